"""Fixed schemas of the back-office tables and a loader that applies them.

Nothing is inferred: every table is read with its declared schema, so a
projection reads only the columns it names and filters reach the parquet
scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layouts of the stored tables and the raw inputs, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "users": (
        "id bigint, email string, password_hash string, full_name string, "
        "phone string, role string, balance_cents bigint, "
        "daily_limit_cents bigint, monthly_limit_cents bigint, "
        "is_blocked boolean, created_at timestamp, updated_at timestamp"),
    "payments": (
        "id bigint, sender_id bigint, recipient_id bigint, "
        "amount_cents bigint, commission_cents bigint, status string, "
        "payment_type string, description string, template_id bigint, "
        "fraud_score int, approved_by bigint, rejection_reason string, "
        "created_at timestamp, processed_at timestamp"),
    "audit_log": (
        "id bigint, user_id bigint, action string, entity_type string, "
        "entity_id bigint, details string, ip_address string, "
        "created_at timestamp"),
    "signup_requests": (
        "seq bigint, ts timestamp, channel string, caller_id bigint, "
        "body string"),
    "payment_requests": (
        "seq bigint, ts timestamp, caller_id bigint, body string"),
    "job_messages": (
        "delivery_id bigint, ts timestamp, body string, "
        "redelivered boolean"),
    "processor_responses": (
        "seq bigint, ts timestamp, payment_id bigint, http_status int, "
        "body string, error string"),
    "staff_decisions": (
        "seq bigint, ts timestamp, payment_id bigint, banker_id bigint, "
        "decision string, body string"),
    "request_log": (
        "seq bigint, ts timestamp, user_id bigint, method string, "
        "path string, status int"),
    "load_results": (
        "result_id bigint, run_id bigint, phase string, status_code int, "
        "duration_ns bigint, error string"),
    "metric_samples": (
        "metric string, labels map<string,string>, ts timestamp, "
        "value double"),
    "service_journal": (
        "seq bigint, ts timestamp, op string, email string, role string, "
        "balance_cents bigint, recipient_email string, amount_cents bigint, "
        "payment_seq bigint, result string"),
    "exporter_samples": (
        "metric string, labels map<string,string>, ts timestamp, "
        "value double"),
}

# Defaults the schema gives to columns an older export may lack.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"role": "CLIENT", "balance_cents": 0,
              "daily_limit_cents": 10_000_000,
              "monthly_limit_cents": 100_000_000, "is_blocked": False},
    "payments": {"commission_cents": 0, "status": "PENDING",
                 "payment_type": "SINGLE", "fraud_score": 0},
}

TABLES = tuple(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str, fill_defaults: bool = True) -> DataFrame:
    """Read table ``name`` stored under ``base_dir`` with its fixed schema.

    A column the stored files lack entirely takes the schema's default
    (an older export without ``commission_cents`` reads as 0).  Nulls in
    columns that exist are kept: finding them is a data-quality job.
    """
    path = table_path(base_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    defaults = COLUMN_DEFAULTS.get(name)
    if not fill_defaults or not defaults:
        return df
    stored = {c.lower() for c in spark.read.parquet(path).columns}
    for column, value in defaults.items():
        if column not in stored:
            df = df.withColumn(column, F.lit(value).cast(df.schema[column].dataType))
    return df


class Tables:
    """Lazy, cached access to the tables of one snapshot folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.base_dir, name)
        return self._cache[name]
