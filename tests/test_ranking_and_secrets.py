import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.__main__ import typed_params
from ledgerloom.functions.columns import request_limit
from ledgerloom.functions.ranking import rank_rows
from ledgerloom.operators.intake import judge_signups
from ledgerloom.sources.tables import Tables

from .conftest import sf_dir


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_ranks_are_gapless_on_large_wide_inputs(spark, keys):
    n = 120_000
    df = spark.range(n).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("k"),
        F.xxhash64("id").alias("o"), F.repeat(F.col("id").cast("string"), 5).alias("wide"))
    got = rank_rows(df, [F.asc("o"), F.asc("id")], keys=keys).toPandas().sort_values([*keys, "o"])
    want = got.groupby(keys).cumcount() + 1 if keys else range(1, n + 1)
    assert got["rank"].tolist() == list(want)


def test_no_password_reaches_the_checkpoint_folder(spark):
    secret = "made-up-password-7431"  # made up for the test
    body = json.dumps({"email": "made.up@example.com", "password": secret, "full_name": "Made Up"})
    request = spark.createDataFrame([(10 ** 9, None, "public", None, body)],
                                    "seq long, ts timestamp, channel string, caller_id long, body string")
    row = judge_signups(request, Tables(spark, sf_dir("sf0.001")).users).first()
    assert row["outcome"] == "accepted" and len(row["password_hash"]) == 64
    folders = [spark.sparkContext.getCheckpointDir(), spark.conf.get("spark.checkpoint.dir")]
    for folder in folders:
        for top, _, names in os.walk(folder.removeprefix("file:")):
            for name in names:
                with open(os.path.join(top, name), "rb") as f:
                    assert secret.encode() not in f.read()


def test_command_line_parameters_take_the_type_of_the_default():
    def job(spark, base_dir, timeout_s=60, share=0.5, all_rows=False, q=None):
        pass

    given = ["timeout_s=5", "share=0.25", "all_rows=true", "q=a=b"]
    assert typed_params(job, given) == {"timeout_s": 5, "share": 0.25, "all_rows": True, "q": "a=b"}


def test_limits_take_plain_digits_only():
    assert [request_limit(x) for x in ("5", "+5", "1_0", " 5 ", "٥", None)] == [5, 5, 100, 100, 100, 100]
