import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.files import open_input
from ledgerloom.llm.packing import best_fit, empty_bins, pack_documents
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.token_files import frame, read_frame, read_token_files, unpack, write_token_files
from ledgerloom.llm.tokens import PieceEncoder, cut_pieces, tokenizer_file

TEXTS = [None, "", " ", "a", "it's  two  spaces", " lead and trail ", "tab\t x\n\n y \n z", "naïve ÉCOLE x y 12 345",
         "<|endoftext|> as text", "é ﬁ ½ 漢字 кот", "\x1c a\x1d b \x85 c", "... !! ?? 'll we'll"]


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    encoder, rnd = PieceEncoder(tokenizer_file(name), remembered=50), random.Random(1)
    texts = TEXTS + ["".join(rnd.choice(" \n\tab'sÉ1.!  ") for _ in range(60)) for _ in range(300)]
    for at in range(0, len(texts), 40):
        part = texts[at:at + 40]
        for text, ids in zip(part, encoder.encode(part), strict=True):
            assert np.frombuffer(ids, encoder.dtype).tolist() == whole(encoder.tokenizer, text), repr(text)


def test_texts_are_cut_only_between_other_characters():
    assert cut_pieces("a b\nc d") == ["a", "b\nc", "d"]
    for text in ("a  b", " a", "a ", "a \nb", "a\n b", "a\u2003 b"):
        assert cut_pieces(text) == [text]


def documents(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "a", "x"), (None, "no id", "y"), (99, "long text " * 4000, "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)


def test_records_come_back_in_order_and_by_offset(spark, tmp_path):
    docs, folder, path = documents(spark), f"file://{tmp_path}/tokens", tokenizer_file("word_bpe_49k.json")
    index = write_token_files(docs, folder, path, end_id=1).collect()
    tokenizer, place = PieceEncoder(path).tokenizer, 0
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is not None, i))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in got:
        ids = [*whole(tokenizer, texts[r["doc_id"]]), 1]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (place, ids)
        place += len(ids)
    for r in random.Random(2).sample(index, len(index)):
        with open_input(r["file"]) as handle:
            handle.seek(r["offset"])
            doc_id, ids = unpack(read_frame(handle))
        assert (doc_id, len(ids)) == (r["doc_id"], r["n_tokens"])


def test_damage_is_found(tmp_path):
    data = bytearray(frame(b"payload"))
    data[14] ^= 1
    (tmp_path / "x").write_bytes(data)
    with open(tmp_path / "x", "rb") as handle, pytest.raises(ValueError):
        read_frame(handle)


def test_packing_keeps_every_piece_and_fills_sequences(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = PieceEncoder(path).tokenizer
    got = pack_documents(documents(spark), path, end_id=0, capacity=64).collect()
    texts = {r["doc_id"]: r["text"] for r in documents(spark).collect()}
    for doc_id, text in texts.items():
        ids = [*whole(tokenizer, text), 0]
        own = sorted((r for r in got if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        if doc_id != 3:
            assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 64 for r in own[1:])
        for r in own:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())
    for s in {r["sequence_id"] for r in got}:
        at = 0
        for r in sorted((r for r in got if r["sequence_id"] == s), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
    assert pack_documents(documents(spark).limit(0), path, end_id=0).count() == 0


def test_local_search_empties_bins():
    lengths = [6, 4, 4, 3, 3]  # best fit opens three bins of ten
    assert len(best_fit(lengths, 10)) == 2 or len(empty_bins(lengths, best_fit(lengths, 10), 10)) == 2
    rnd = random.Random(4)
    for _ in range(30):
        lengths = [rnd.randint(1, 100) for _ in range(rnd.randint(1, 200))]
        first = best_fit(lengths, 100)
        bins = empty_bins(lengths, [list(b) for b in first], 100)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths))) and len(bins) <= len(first)
        assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
    assert len(empty_bins([5, 5, 6, 4], [[0, 3], [1], [2]], 10)) == 2


def test_shards_are_even_and_gapless(spark):
    rnd = random.Random(6)
    rows = [(i, "copy " * 20 if i % 3 == 0 else "w " * rnd.randint(0, 90) + str(i)) for i in range(3000)]
    rows += [(None, None), (7, ""), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = assign_shards(docs, shards=8, cells=256).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    small = docs.where("doc_id % 3 != 0").withColumn("text", F.concat("text", F.lit("!"))).where("doc_id < 500")
    both = assign_shards(small.union(small), shards=8, cells=64).toPandas()
    assert both.groupby("text_crc32")["shard"].nunique().max() == 1
    assert assign_shards(docs.limit(0)).count() == 0


def test_copies_stay_together_unless_they_fill_a_shard(spark):
    rows = [(i, f"{i} " + "w " * 50) for i in range(4000)]
    rows += [(5000 + i, f"copy {i % 5} " + "c " * 50) for i in range(600)]  # each a fifth of a shard
    rows += [(6000 + i, "") for i in range(2000)]  # few bytes, but over two shards' rows
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=8, cells=256).toPandas()
    copies = got[got["doc_id"].between(5000, 5999)]
    assert copies["text_crc32"].nunique() == 5 and copies.groupby("text_crc32")["shard"].nunique().max() == 1
    for measure in (got.groupby("shard")["size"].sum(), got.groupby("shard").size()):
        assert len(measure) == 8 and measure.max() < 1.1 * measure.min()


def test_a_word_is_encoded_once_whatever_follows_it():
    text = "Some words\nsome, words. été.\nWords été some,.\n\nwords 3.5 ².\nσας. word's, été\nSome"
    encoder = PieceEncoder(tokenizer_file("word_bpe_49k.json"))
    whole, sent = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    for _ in range(2):
        assert np.frombuffer(encoder.encode([text])[0], encoder.dtype).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert len(sent) == len(set(sent)) and sum("été" in s for s in sent) == 1


def test_plain_words_are_merged_once_in_any_case():
    text = "Word WORD word, Word. H\u0331at h\u0331at A\u030angstrom ÉTÉ İi Éa3B don't"
    encoder = PieceEncoder(tokenizer_file("word_bpe_49k.json"))
    merge, merged = encoder.merge, []
    encoder.merge = lambda word: merged.append(word) or merge(word)
    for t in (text, "Some WORD some\nWord.\nwords é", "Plain Words"):
        assert np.frombuffer(encoder.encode([t])[0], encoder.dtype).tolist() == encoder.tokenizer.encode(t, add_special_tokens=False).ids
    assert merged.count("plain") == merged.count("some") == 1
