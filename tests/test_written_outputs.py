import json
import tempfile
from pathlib import Path

import pytest

from ledgerloom.plans import back_office, publish
from ledgerloom.streaming.rates import _rate_fn

from .conftest import odd_dir


@pytest.mark.parametrize("export", [
    back_office.user_documents_export, back_office.payment_documents_export, back_office.audit_documents_export,
    back_office.client_history_export], ids=lambda f: f.__name__)
def test_exports_write_json_lines_and_reruns_replace_them(spark, export):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        docs = sorted(r.doc for r in export(spark, odd_dir(), out_dir=out).collect())
        lines = spark.read.text(publish.latest_version(spark, f"{out}/documents"))
        assert sorted(r.value for r in lines.collect()) == docs and docs


def test_exported_lines_are_compressed(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.range(20_000).selectExpr("concat('{\"id\":', id, ',\"status\":\"PENDING\"}') as doc")
    path = publish.publish_json_lines(docs, out)
    written = sum(f.stat().st_size for f in Path(path).glob("part-*"))
    assert written < docs.selectExpr("sum(octet_length(doc) + 1)").first()[0] / 4
    assert spark.read.text(path).exceptAll(docs).isEmpty() and spark.read.text(path).count() == 20_000


def test_admin_overview_document(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    row = back_office.admin_overview_export(spark, odd_dir(), out_dir=out).first()
    [line] = spark.read.text(publish.latest_version(spark, f"{out}/documents")).collect()
    doc = json.loads(line.value)
    assert doc["payments"]["payments_total"] == row.payments_total
    assert [b["banker_id"] for b in doc["bankers"]] == [b.banker_id for b in row.bankers]


@pytest.mark.parametrize("decode,key", [
    (back_office.signup_request_decode, "seq"), (back_office.payment_request_decode, "seq"),
    (back_office.job_decode, "delivery_id")], ids=["signups", "payments", "jobs"])
def test_undecodable_rows_are_set_aside(spark, decode, key):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bad = {r[key] for r in decode(spark, odd_dir(), out_dir=out).where("malformed").collect()}
    aside = publish.read_latest(spark, f"{out}/quarantine")
    assert {r[key] for r in aside.collect()} == bad and "body" in aside.columns


def test_samples_beyond_the_lateness_change_no_step():
    import pandas as pd

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    minute = 60_000_000
    fold, state = _rate_fn(10_000_000, 5 * minute, 10 * minute), State()

    def feed(*samples):
        batch = pd.DataFrame(samples, columns=["us", "value"])
        return pd.concat(fold(("m", "s"), iter([batch]), state))

    assert len(feed(*[(m * minute, float(m)) for m in range(30)]))
    assert feed((18 * minute - 1, 0.0)).empty
    assert len(feed((20 * minute - 1, 0.0)))
