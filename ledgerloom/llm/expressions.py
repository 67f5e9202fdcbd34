"""Column expressions shared by the operators that run without Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def count_matches(text: Column, pattern: str) -> Column:
    """Characters of ``text`` inside matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def split_words(text: Column, breaks: str) -> Column:
    """The non-empty pieces of ``text`` between matches of ``breaks``."""
    return F.filter(F.split(text, breaks), lambda w: w != "")
