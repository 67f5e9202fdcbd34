"""Decoding of raw JSON request and reply bodies.

The back office decodes bodies with rules that Spark's ``from_json`` cannot
state exactly: field names match ignoring case, the last duplicate that is not null wins, a
number must be an integer to fill an integer field (``1.0`` or ``"5"`` make
the body undecodable), absent or null fields take zero values, and some
bodies may carry trailing text after the object while others may not.

The decoder is a small per-row helper run as an Arrow-batched pandas UDF:
Spark partitions the rows and runs it next to the data; oversized bodies are
cut off on the JVM side before any byte crosses to Python.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest request body the API accepts, in bytes.
MAX_BODY_BYTES = 1_048_576
# Bytes of a processor reply that are read.
REPLY_READ_BYTES = 4096

INT64_MIN = -(2 ** 63)
INT64_MAX = 2 ** 63 - 1

_JSON_WS = " \t\n\r"
# Characters Go's strings.TrimSpace removes (unicode.IsSpace).
GO_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
            "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_SURROGATE = re.compile("[\ud800-\udfff]")


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def new_decoder() -> json.JSONDecoder:
    """A decoder keeping each object's (name, value) pairs in order and
    rejecting NaN and Infinity.  Made per batch: its C scanner cannot be
    shipped to executors."""
    return json.JSONDecoder(object_pairs_hook=list, parse_constant=_reject_constant)


def _clean(text: str) -> str:
    # A lone \uD800 escape decodes to an unpaired surrogate; show it as the
    # replacement character, as a Go decoder does.
    return _SURROGATE.sub("\ufffd", text)


def decode_fields(text, fields: dict[str, str], exact: bool, decoder: json.JSONDecoder | None = None):
    """Decode one body into ``{field: value}`` or ``None`` if undecodable.

    ``fields`` maps lower-case field names to ``"string"``, ``"long"`` or
    ``"int"``.  With ``exact`` only whitespace may follow the object,
    otherwise trailing text is ignored.
    """
    if text is None:
        return None
    n = len(text)
    i = 0
    while i < n and text[i] in _JSON_WS:
        i += 1
    if i >= n or text[i] != "{":
        return None
    try:
        pairs, end = (decoder or new_decoder()).raw_decode(text, i)
    except (ValueError, RecursionError):
        return None
    if exact and text[end:].strip(_JSON_WS):
        return None
    values: dict[str, object] = {}
    for key, value in pairs:
        name = key.lower()
        kind = fields.get(name)
        if kind is None:
            continue
        if value is None:
            continue  # a null never overwrites an earlier value
        if kind == "string":
            if not isinstance(value, str):
                return None
            values[name] = _clean(value)
        else:
            if isinstance(value, bool) or not isinstance(value, int):
                return None
            lo, hi = ((INT64_MIN, INT64_MAX) if kind == "long"
                      else (-(2 ** 31), 2 ** 31 - 1))
            if value < lo or value > hi:
                return None
            values[name] = value
    return values


_SPARK_TYPES = {"string": T.StringType(), "long": T.LongType(),
                "int": T.IntegerType()}


def _zero(kind: str):
    return "" if kind == "string" else 0


def json_object_decoder(fields: dict[str, str], exact: bool = False,
                        read_bytes: int | None = None,
                        zero_absent: bool = True):
    """Build a column function decoding a JSON object body into a struct.

    The struct has ``ok`` (the body decoded) and one field per entry of
    ``fields``.  When ``zero_absent`` is set, absent or null fields give
    ``''`` or ``0``; otherwise they stay null so that callers can tell
    "absent" from "empty".  Undecodable bodies give ``ok = false`` and null
    fields.  ``read_bytes`` keeps only that many leading UTF-8 bytes.
    """
    names = list(fields)
    schema = T.StructType(
        [T.StructField("ok", T.BooleanType(), False)]
        + [T.StructField(n, _SPARK_TYPES[fields[n]], True) for n in names])
    lowered = {n.lower(): fields[n] for n in names}
    by_lower = {n.lower(): n for n in names}

    def decode_series(bodies: pd.Series) -> pd.DataFrame:
        decoder = new_decoder()
        ok = []
        cols: dict[str, list] = {n: [] for n in names}
        for body in bodies:
            text = body
            if text is not None and read_bytes is not None:
                raw = text.encode("utf-8")
                if len(raw) > read_bytes:
                    text = raw[:read_bytes].decode("utf-8", "ignore")
            got = decode_fields(text, lowered, exact, decoder)
            ok.append(got is not None)
            for low, name in by_lower.items():
                if got is None:
                    cols[name].append(None)
                    continue
                value = got.get(low)
                if value is None and zero_absent:
                    value = _zero(lowered[low])
                cols[name].append(value)
        out = {"ok": pd.Series(ok, dtype=bool)}
        for name in names:
            kind = fields[name]
            if kind == "string":
                out[name] = pd.Series(cols[name], dtype=object)
            else:
                out[name] = pd.Series(cols[name], dtype="Int64" if kind == "long" else "Int32")
        return pd.DataFrame(out)

    # Marked non-deterministic so that the optimizer evaluates it once per row
    # instead of inlining the struct into every field it is read from.
    udf = F.pandas_udf(decode_series, returnType=schema).asNondeterministic()

    def apply(body: Column, max_bytes: int | None = None) -> Column:
        if max_bytes is not None:
            body = F.when(F.octet_length(body) <= F.lit(max_bytes), body)
        return udf(body)

    return apply


def go_trim_space(text: str) -> str:
    return text.strip(GO_SPACE)


def read_head(text: str | None, limit: int = REPLY_READ_BYTES) -> str | None:
    """The first ``limit`` UTF-8 bytes of ``text`` (a partial character is dropped)."""
    if text is None:
        return None
    raw = text.encode("utf-8")
    if len(raw) <= limit:
        return text
    return raw[:limit].decode("utf-8", "ignore")


# Decoders of the bodies the back office receives.
SIGNUP_FIELDS = {"email": "string", "password": "string",
                 "full_name": "string", "phone": "string", "role": "string",
                 "balance": "long"}
PAYMENT_FIELDS = {"recipient_id": "long", "amount": "long",
                  "description": "string", "payment_type": "string"}
JOB_FIELDS = {"payment_id": "long"}
REJECTION_FIELDS = {"reason": "string"}

decode_signup_body = json_object_decoder(SIGNUP_FIELDS)
decode_payment_body = json_object_decoder(PAYMENT_FIELDS)
decode_job_body = json_object_decoder(JOB_FIELDS, exact=True)
decode_rejection_body = json_object_decoder(REJECTION_FIELDS)
