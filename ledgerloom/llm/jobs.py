"""The corpus operators applied to whole tables.

Every job takes ``(spark, base_dir)``; ``base_dir`` holds one parquet table
per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from .alignment import align_tokens, rate_links
from .archives import archive_pages
from .decontamination import find_test_passages, hit_words
from .language_model import score_texts
from .licenses import find_licenses
from .line_quality import judge_lines
from .packing import pack_documents
from .repeats import remove_repeats
from .sharding import assign_shards
from .similarity import similar_groups
from .token_files import read_token_files, write_token_files
from .tokens import tokenizer_file
from .toxicity import labelled_sample, learn_toxicity, rate_toxicity


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and which items."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_test_passages(docs, table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"))


def line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures and the line-first verdict of every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return judge_lines(docs).drop("text", "clean_text")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names, and where."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return find_licenses(docs).drop("text")


def token_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token records in order of their ids and read the files back."""
    folder = run_folder(spark, "token_records")
    write_token_files(table(spark, base_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 2048."""
    return pack_documents(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of nearly equal size."""
    return assign_shards(table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and read back their captures by URL and time.

    The pages carry no capture time; their ids give the order, a second apart
    within a span that any date format can state.
    """
    pages = table(spark, base_dir, "pages")
    captured = F.timestamp_seconds(F.pmod("page_id", F.lit(1 << 31)))
    captures = archive_pages(pages, run_folder(spark, "page_archives"), captured)
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                           "url_key", "captured")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similar_groups(table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove every byte of a document inside a 400-byte string that the documents repeat."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).drop("text", "kept_text")


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How predictable every document is from the others' words."""
    return score_texts(table(spark, base_dir, "documents"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers' ids match in every document, and over all of them."""
    aligned = align_tokens(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                           tokenizer_file("piece_bpe_32k.model"))
    hashed = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rate_links(aligned.withColumn("groups_sha256", hashed).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic every document is, learned from three quarters of the labels; the rest are held out."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    machine = learn_toxicity(labelled_sample(docs, labels.where(~held_out), "toxic"))
    return rate_toxicity(docs.select("doc_id", "text"), machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
