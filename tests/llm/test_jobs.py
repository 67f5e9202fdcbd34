"""The corpus jobs on small tables written by the tests."""

import hashlib
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerloom.llm import jobs
from ledgerloom.llm.tokens import tokenizer_file


def test_pages_of_any_id_are_archived(spark, tmp_path):
    ids = [0, 7, 10 ** 12, -10 ** 12, 2 ** 62, 2 ** 63 - 1, -2 ** 63]
    spark.createDataFrame([(i, "http://a.org/", f"page {i}") for i in ids], "page_id long, url string, html string") \
        .write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: r["payload_digest"] for r in jobs.page_archives(spark, str(tmp_path)).collect()}
    assert got == {i: hashlib.sha256(f"page {i}".encode()).hexdigest() for i in ids}


def test_contamination_names_the_items(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, f"Before {passage.upper()} after"), (2, "short test"), (3, "clean"), (4, None)],
                          "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b10", passage), ("b9", "a short test"), ("b2", "short test"), ("b3", None)],
                          "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    digest = lambda items: hashlib.sha256(items.encode()).hexdigest()
    got = {r["doc_id"]: tuple(r)[1:6] for r in jobs.benchmark_contamination(spark, str(tmp_path)).collect()}
    assert got == {1: (13, 11, 1, digest("b10"), True), 2: (2, 2, 1, digest("b2"), True),
                   3: (1, 0, 0, digest(""), False), 4: (0, 0, 0, digest(""), False)}


def test_token_records_and_shards_state_checksums(spark, tmp_path):
    texts = {1: "Some words, some more.", 2: None, 5: "é " * 500}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer, start = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    got = {r["doc_id"]: tuple(r)[1:4] for r in jobs.token_records(spark, str(tmp_path)).collect()}
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for r in jobs.document_shards(spark, str(tmp_path)).collect():
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 16, zlib.crc32(data), "bytes")
