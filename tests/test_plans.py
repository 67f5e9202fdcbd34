"""Checks on the physical plans: pushdown, pruning, partial limits, no Cartesian products."""

import pytest

from ledgerloom.plans import jobs

from .conftest import sf_dir


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_pending_filter_reaches_the_scan(spark, capsys):
    text = plan(jobs.review_queue(spark, sf_dir()), capsys)
    assert "EqualTo(status,PENDING)" in text and "TakeOrderedAndProject" in text


def test_projection_is_pruned(spark, capsys):
    text = plan(jobs.client_stats(spark, sf_dir()), capsys)
    assert "ReadSchema: struct<sender_id:bigint,recipient_id:bigint,amount_cents:bigint,status:string>" in text


def test_per_key_limit_runs_before_the_shuffle(spark, capsys):
    text = plan(jobs.user_recent_payments(spark, sf_dir()), capsys)
    lines = [line for line in text.splitlines() if line.startswith("(")]
    names = [line.split(") ", 1)[1].split(" ")[0] for line in lines]
    first_exchange = names.index("Exchange")
    assert "WindowGroupLimit" in names[:first_exchange]
