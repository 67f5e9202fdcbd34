import datetime as dt
import json
import os
import tempfile

from ledgerloom.plans import back_office

from .conftest import odd_dir, sf_dir


def _instant(text):
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=None)


def test_user_documents_shape(spark):
    base = odd_dir()
    users = {r.id: r for r in spark.read.parquet(f"{base}/users.parquet").collect()}
    docs = back_office.user_documents_export(spark, base).collect()
    assert len(docs) == len(users)
    for d in docs:
        doc = json.loads(d.doc)
        u = users[d.user_id]
        assert "password_hash" not in doc and "updated_at" not in doc
        assert doc["balance"] == u.balance_cents and doc["email"] == u.email
        assert ("phone" in doc) == bool(u.phone)
        assert _instant(doc["created_at"]) == u.created_at


def test_payment_and_audit_documents(spark):
    base = odd_dir()
    pays = {r.id: r for r in spark.read.parquet(f"{base}/payments.parquet").collect()}
    for d in back_office.payment_documents_export(spark, base).collect():
        doc = json.loads(d.doc)
        p = pays[d.payment_id]
        assert "template_id" not in doc and doc["amount"] == p.amount_cents
        assert ("description" in doc) == bool(p.description)
        assert ("approved_by" in doc) == (p.approved_by is not None)
        assert ("processed_at" in doc) == (p.processed_at is not None)
        if p.processed_at is not None:
            assert _instant(doc["processed_at"]) == p.processed_at
    audit = {r.id: r for r in spark.read.parquet(f"{base}/audit_log.parquet").collect()}
    for d in back_office.audit_documents_export(spark, base).collect():
        doc = json.loads(d.doc)
        a = audit[d.audit_id]
        assert ("details" in doc) == bool(a.details) and ("user_id" in doc) == (a.user_id is not None)


def test_payment_scoring_records_every_request(spark):
    base = sf_dir("sf0.001")
    scored = back_office.payment_scoring(spark, base)
    n = spark.read.parquet(f"{base}/payments.parquet").count()
    rows = scored.collect()
    assert len(rows) == n and all(r.http_status == 200 for r in rows)


def test_command_line_publishes_a_version(spark):
    from ledgerloom.__main__ import job_table, main
    assert {"banker_leaderboard", "settlement_stream", "back_office_refresh"} <= set(job_table())
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["users_by_role", sf_dir("sf0.001"), out])
    versions = os.listdir(os.path.join(out, "users_by_role"))
    assert len(versions) == 1 and os.path.exists(os.path.join(out, "users_by_role", versions[0], "_SUCCESS"))
