"""Body decoding rules, row by row.  All bodies here are made up for the test."""

from ledgerloom.operators import intake, queue

_HEAD = '{"email":"a@x","password":"p","full_name":"A","pad":"'
BIG = _HEAD + "x" * (1_048_576 - len(_HEAD) - 2) + '"}'


def test_signup_decoding(spark):
    bodies = [
        (1, '{"Email":"a@x","EMAIL":"b@x","password":"p","full_name":"A","balance":5} trailing'),
        (2, '  {"email":"a@x","balance":"5"}'),
        (3, '{"email":"a@x","balance":1.0}'),
        (4, '{"email":"a@x","unknown":{"deep":[1,2]},"role":null}'),
        (5, "not json"),
        (6, '{"email":"a@x","phone":7}'),
        (7, BIG),
        (8, BIG.replace('"pad":"', '"pad":"y')),
        (9, '{"balance":9223372036854775807}'),
        (10, '{"balance":9223372036854775808}'),
        (11, "[]"),
        (12, '{"email":"a@x","Email":null,"balance":3,"balance":null}'),
        (13, '{"email":null,"EMAIL":"a@x"}'),
        (14, '{"email":5,"email":null}'),
    ]
    df = spark.createDataFrame([(s, "2025-10-01", "public", None, b) for s, b in bodies],
                               "seq bigint, ts string, channel string, caller_id bigint, body string") \
        .selectExpr("seq", "CAST(ts AS timestamp) AS ts", "channel", "caller_id", "body")
    got = {r.seq: r for r in intake.signup_request_decode(df).collect()}
    assert (got[1].email, got[1].has_password, got[1].balance, got[1].malformed) == ("b@x", True, 5, False)
    assert got[2].malformed and got[3].malformed and got[5].malformed and got[6].malformed
    assert (got[4].email, got[4].role, got[4].phone, got[4].has_password, got[4].balance) == ("a@x", "", "", False, 0)
    assert len(BIG.encode()) <= 1_048_576 and not got[7].malformed
    assert got[8].malformed
    assert got[9].balance == 9223372036854775807 and got[10].malformed and got[11].malformed
    assert got[2].email is None
    assert (got[12].email, got[12].balance, got[13].email, got[14].malformed) == ("a@x", 3, "a@x", True)


def test_payment_request_decoding(spark):
    bodies = [(1, '{"recipient_id":2,"amount":100,"payment_type":""}'), (2, '{"amount":1.5}'),
              (3, '{"amount":"100"}'), (4, ""), (5, '{"Recipient_ID":3} x'), (6, None)]
    df = spark.createDataFrame([(s, "2025-10-01", 1, b) for s, b in bodies],
                               "seq bigint, ts string, caller_id bigint, body string") \
        .selectExpr("seq", "CAST(ts AS timestamp) AS ts", "caller_id", "body")
    got = {r.seq: r for r in intake.payment_request_decode(df).collect()}
    assert (got[1].recipient_id, got[1].amount, got[1].payment_type, got[1].malformed) == (2, 100, "", False)
    assert got[2].malformed and got[3].malformed and got[4].malformed and got[6].malformed
    assert (got[5].recipient_id, got[5].amount, got[5].description) == (3, 0, "")


def test_job_decoding(spark):
    bodies = [(1, "{}"), (2, ' {"payment_id": 5} \n'), (3, '{"payment_id":"5"}'), (4, '{"payment_id":5} x'),
              (5, '{"PAYMENT_ID":7,"extra":true}'), (6, "null"), (7, '{"payment_id":99999999999999999999}'),
              (8, '{"payment_id":null}')]
    df = spark.createDataFrame([(d, "2025-10-01", b, False) for d, b in bodies],
                               "delivery_id bigint, ts string, body string, redelivered boolean") \
        .selectExpr("delivery_id", "CAST(ts AS timestamp) AS ts", "body", "redelivered")
    got = {r.delivery_id: (r.payment_id, r.malformed) for r in queue.job_decode(df).collect()}
    assert got == {1: (0, False), 2: (5, False), 3: (None, True), 4: (None, True), 5: (7, False),
                   6: (None, True), 7: (None, True), 8: (0, False)}
