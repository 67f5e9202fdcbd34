import tempfile

from ledgerloom.sources.tables import load_table


def test_absent_columns_take_defaults_and_nulls_stay(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # An older export without commission_cents and payment_type; one stored status is null.
    spark.createDataFrame([(1, 2, 3, 100, "PENDING"), (2, 2, 3, 5, None)],
                          "id bigint, sender_id bigint, recipient_id bigint, amount_cents bigint, status string") \
        .write.parquet(f"{base}/payments.parquet")
    rows = {r.id: r for r in load_table(spark, base, "payments").collect()}
    assert rows[1].commission_cents == 0 and rows[1].payment_type == "SINGLE" and rows[1].fraud_score == 0
    assert rows[2].status is None
    assert rows[1].description is None and rows[1].template_id is None
