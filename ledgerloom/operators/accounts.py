"""Money and identity across accounts: statements, shared identities and transfer rings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MICROS_PER_DAY
from ..functions.components import components
from ..functions.lineage import stored
from ..functions.ranking import rank_rows, running_sums

SETTLED = ("COMPLETED", "APPROVED")


def account_statements(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Every stored account's settled payments as numbered lines with a running total.

    The sender is debited the amount and the commission, the recipient credited
    the amount; a payment to oneself gives both lines, the debit first.
    """
    debit = F.struct(F.col("sender_id").alias("user_id"), F.col("recipient_id").alias("counterparty_id"),
                     F.lit(0).alias("side"), (-(F.col("amount_cents") + F.col("commission_cents"))).alias("amount_cents"))
    credit = F.struct(F.col("recipient_id").alias("user_id"), F.col("sender_id").alias("counterparty_id"),
                      F.lit(1).alias("side"), F.col("amount_cents"))
    lines = payments.where(F.col("status").isin(*SETTLED)).select(
        F.col("id").alias("payment_id"), F.coalesce("processed_at", "created_at").alias("booked_at"),
        F.inline(F.array(debit, credit)))
    lines = lines.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    ranked = rank_rows(lines, [F.asc("booked_at"), F.asc("payment_id"), F.asc("side")], ["user_id"], "line")
    return running_sums(ranked, ["user_id"], "line", "amount_cents", "running_cents").select(
        "user_id", "line", "payment_id", "counterparty_id", "booked_at", "amount_cents", "running_cents")


ACCOUNT_STATEMENTS_SQL = """
WITH lines AS (
  SELECT sender_id AS user_id, id AS payment_id, recipient_id AS counterparty_id, 0 AS side,
    coalesce(processed_at, created_at) AS booked_at, -(amount_cents + commission_cents) AS amount_cents
  FROM payments WHERE status IN ('COMPLETED', 'APPROVED')
  UNION ALL
  SELECT recipient_id, id, sender_id, 1, coalesce(processed_at, created_at), amount_cents
  FROM payments WHERE status IN ('COMPLETED', 'APPROVED'))
SELECT user_id, row_number() OVER w AS line, payment_id, counterparty_id, booked_at, amount_cents,
  CAST(sum(amount_cents) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_cents
FROM lines WHERE user_id IN (SELECT id FROM users)
WINDOW w AS (PARTITION BY user_id ORDER BY booked_at, payment_id, side)
"""

MIN_PHONE_DIGITS = 10


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Accounts connected by a shared email or phone number, through any number of others.

    Emails are compared without outer white space and in lower case, phones by
    their digits.  All holders of an email or phone are linked to the one with
    the smallest id, so a widely shared one costs a link an account.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)\A\s+|\s+\z", ""))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    keys = F.array(F.when(email != "", F.concat(F.lit("e"), email)),
                   F.when(F.length(phone) >= MIN_PHONE_DIGITS, F.concat(F.lit("p"), phone)))
    held = users.select(F.col("id").alias("b"), F.explode(F.array_compact(keys)).alias("key"))
    first = held.groupBy("key").agg(F.min("b").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = components(held.join(first, "key").select("a", "b"))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("n_accounts"))
    return found.join(sizes, "component").select(
        F.col("id").alias("user_id"), F.col("component").alias("group_id"), "n_accounts")


DUPLICATE_ACCOUNTS_SQL = """
WITH RECURSIVE held AS (
  SELECT id, 'e' || lower(trim(email)) AS key FROM users WHERE trim(email) <> ''
  UNION ALL
  SELECT id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM users
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM held a JOIN held b USING (key)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS user_id, min(b) AS group_id, count(*) AS n_accounts FROM reached GROUP BY a HAVING count(*) > 1
"""

RING_DAYS = 30


def account_triangles(payments: DataFrame) -> DataFrame:
    """``a, b, c`` for accounts where a paid b, b paid c and c paid a, in each of the three rotations.

    Every triangle is found at its corner with the fewest partners, so an
    account that deals with everybody never has all its partners paired.
    """
    pairs = stored(payments.where("sender_id <> recipient_id").select(
        F.col("sender_id").alias("a"), F.col("recipient_id").alias("b")).distinct())
    degree = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    ranked = pairs.join(degree.select(F.col("id").alias("a"), F.col("n").alias("n_a")), "a").join(
        degree.select(F.col("id").alias("b"), F.col("n").alias("n_b")), "b")
    a_first = F.struct("n_a", "a") < F.struct("n_b", "b")
    out = ranked.where(a_first).select("a", "b")
    back = ranked.where(~a_first).select(F.col("a").alias("c"), F.col("b").alias("a"))
    closing = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"))
    found = out.join(back, "a").where("b <> c").join(closing, ["b", "c"], "left_semi")
    turns = [F.struct(F.col(x).alias("a"), F.col(y).alias("b"), F.col(z).alias("c")) for x, y, z in ("abc", "bca", "cab")]
    return found.select(F.inline(F.array(*turns)))


def transfer_rings(payments: DataFrame, days: int = RING_DAYS) -> DataFrame:
    """Three payments in time order that send money from an account through two others and back.

    The accounts that can form a ring are found first, then their payments are
    joined within periods of ``days``, so long histories between two accounts
    meet only where their times are close.
    """
    span = max(days, 1) * MICROS_PER_DAY
    triangles = stored(account_triangles(payments))
    at = F.unix_micros("created_at")
    period = F.floor(at / F.lit(span)).cast("long")
    sent = payments.join(triangles.select(F.col("a").alias("sender_id"), F.col("b").alias("recipient_id")).distinct(),
                         ["sender_id", "recipient_id"], "left_semi").select(
        "sender_id", "recipient_id", "id", at.alias("at"), "amount_cents", period.alias("period"))
    sent = stored(sent)

    def step(name: str, source: str, target: str) -> DataFrame:
        # A ring is filed under its first payment's period; later ones may fall in the next.
        return sent.select(F.col("sender_id").alias(source), F.col("recipient_id").alias(target),
                           F.struct("at", "id").alias(name), F.col("amount_cents").alias(f"{name}_cents"),
                           F.explode(F.array("period", F.col("period") - 1)).alias("period"))

    first = sent.select(F.col("sender_id").alias("a"), F.col("recipient_id").alias("b"),
                        F.struct("at", "id").alias("first"), F.col("amount_cents").alias("first_cents"), "period")
    latest = F.col("first.at") + F.lit(days * MICROS_PER_DAY)
    rings = (first.join(triangles, ["a", "b"])
             .join(step("second", "b", "c"), ["b", "c", "period"])
             .where((F.col("second") > F.col("first")) & (F.col("second.at") <= latest))
             .join(step("third", "c", "a"), ["c", "a", "period"])
             .where((F.col("third") > F.col("second")) & (F.col("third.at") <= latest)))
    return rings.select(
        F.col("first.id").alias("first_id"), F.col("second.id").alias("second_id"), F.col("third.id").alias("third_id"),
        F.col("a").alias("account_a"), F.col("b").alias("account_b"), F.col("c").alias("account_c"),
        (F.col("first_cents") + F.col("second_cents") + F.col("third_cents")).alias("total_cents"))


TRANSFER_RINGS_SQL = """
SELECT p.id AS first_id, q.id AS second_id, r.id AS third_id, p.sender_id AS account_a,
  q.sender_id AS account_b, r.sender_id AS account_c, p.amount_cents + q.amount_cents + r.amount_cents AS total_cents
FROM payments p JOIN payments q ON q.sender_id = p.recipient_id
JOIN payments r ON r.sender_id = q.recipient_id AND r.recipient_id = p.sender_id
WHERE p.sender_id <> p.recipient_id AND q.sender_id <> q.recipient_id AND r.sender_id <> r.recipient_id
  AND (q.created_at, q.id) > (p.created_at, p.id) AND (r.created_at, r.id) > (q.created_at, q.id)
  AND epoch_us(r.created_at) - epoch_us(p.created_at) <= 30 * 86400000000
"""
