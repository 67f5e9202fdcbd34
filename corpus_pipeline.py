"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  Its result is
written before the next one starts, and deleted after that one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_test_passages
from ledgerloom.llm.line_quality import judge_lines
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.repeats import remove_repeats
from ledgerloom.llm.similarity import similar_groups
from ledgerloom.functions.lineage import stored_alone, stored_in_turn
from ledgerloom.llm.tokens import tokenizer_file


def with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``docs`` with the text of another column, and its length in ``n_chars``."""
    return docs.withColumns({"text": F.col(text), "n_chars": F.length(text).cast("long")}).select(*columns)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are short, repetitive or mostly bad lines."""
    # Through a generator: a filter pushed into the verdict's expressions would split texts again for every word.  So would leaving out columns.
    judged = judge_lines(docs).select(F.inline(F.array(F.struct("*"))))
    return with_text(judged.where("kept"), "clean_text", docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = stored_alone(lambda: similar_groups(docs).where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words or 400 bytes that the documents repeat, and documents with nothing else."""
    return with_text(remove_repeats(docs, words=51), "kept_text", docs.columns).where(F.trim("text") != "")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    tests = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_test_passages(docs, tests).where(F.size("hit_spans") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of a document its place in a training sequence."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", clean_lines),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return stored_in_turn(docs, [lambda kept, stage=stage: stage(spark, kept, sf_dir) for _, stage in STAGES])
