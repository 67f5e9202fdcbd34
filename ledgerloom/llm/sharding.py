"""Dealing documents into shards by vector bin packing.

Rows with equal texts form a group and stay together.  Small groups are
gathered into cells by a hash of the text, larger ones are cells of their own;
only a group that would take over half a shard is cut.  Each cell is a vector
of bytes, words and rows and goes, largest first, to the shard where its dot
product with what the shard still lacks is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lineage import stored
from ..functions.ranking import rank_rows

#: The part of a shard's bytes, words or rows that a group of copies may take uncut.
WHOLE = 0.5


def place(cells: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every row of ``cells`` (one column per measure to balance)."""
    share = cells / np.maximum(cells.sum(axis=0), 1)
    lacking = np.full((shards, cells.shape[1]), 1 / shards)
    out = np.zeros(len(cells), np.int32)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        out[i] = best = np.argmax(lacking @ share[i])
        lacking[best] -= share[i]
    return out


def assign_shards(docs: DataFrame, shards: int = 40, cells: int = 16_384,
                  doc_id: str = "doc_id", text: str = "text", row_bytes: int = 16) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus ``row_bytes``; slots count from 0
    without gaps in each shard.  Null texts have no bytes and form a group with
    the empty ones.  The driver places at most four times ``cells`` cells.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + row_bytes).cast("long").alias("size"),
        F.size(F.split(body, " ")).cast("long").alias("words"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("_text")))
    measures = [F.sum("size"), F.sum("words"), F.count("*")]
    totals = [n or 1 for n in rows.agg(*measures).first()]
    share = F.greatest(*[m / n for m, n in zip(measures, totals, strict=True)])
    large = (rows.groupBy("_text").agg(F.count("*").alias("_n"), share.alias("_share"))
             .where((F.col("_n") > 1) & (F.col("_share") > 1 / cells))
             .select("_text", F.when(F.col("_share") > WHOLE / shards, F.floor(F.col("_share") * cells)).otherwise(1).alias("_cuts")))
    rows = (rows.join(F.broadcast(large), "_text", "left")  # fewer than three times ``cells`` groups are so large
            .withColumn("_cell", F.when(F.col("_cuts").isNull(), F.pmod("_text", F.lit(cells))).otherwise(F.col("_text")))
            .withColumn("_cut", F.coalesce(F.pmod(F.xxhash64("doc_id"), "_cuts"), F.lit(-1).cast("long"))))
    found = rows.groupBy("_cell", "_cut").agg(*measures).orderBy("_cell", "_cut").collect()
    chosen = place(np.array([r[2:] for r in found], float).reshape(-1, 3), shards)
    table = docs.sparkSession.createDataFrame(
        [(r[0], r[1], int(s)) for r, s in zip(found, chosen, strict=True)], "_cell long, _cut long, shard int")
    placed = rows.join(F.broadcast(table), ["_cell", "_cut"])
    ranked = rank_rows(placed.select("doc_id", "size", "text_crc32", "shard"),
                       [F.col("doc_id"), F.col("text_crc32")], keys=["shard"], rank_col="slot")
    return ranked.withColumn("slot", F.col("slot") - 1)
