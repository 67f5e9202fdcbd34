"""Run one job from the command line and write its result as parquet.

    python -m ledgerloom JOB BASE_DIR OUT_DIR [--master local[*]] [--param key=value ...]

``BASE_DIR`` holds the input tables (one ``<name>.parquet`` each); the
result is published as a new version under ``OUT_DIR/JOB``.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import back_office, jobs, service
from .plans.publish import publish_parquet
from .session import build_session
from .streaming import jobs as stream_jobs


def job_table() -> dict:
    table = {}
    for module in (jobs, service, back_office, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "base_dir"]:
                table[name] = fn
    return table


def typed_params(job, given: list[str]) -> dict:
    """``key=value`` texts as keyword arguments, numbers and flags like the job's defaults."""
    out = {}
    for name, _, value in (p.partition("=") for p in given):
        default = inspect.signature(job).parameters[name].default
        if isinstance(default, bool):
            out[name] = value.lower() in ("1", "true", "yes")
        else:
            out[name] = type(default)(value) if isinstance(default, (int, float)) else value
    return out


def main(argv=None) -> None:
    table = job_table()
    ap = argparse.ArgumentParser(prog="ledgerloom")
    ap.add_argument("job", choices=sorted(table))
    ap.add_argument("base_dir")
    ap.add_argument("out_dir")
    ap.add_argument("--master", default="local[*]")
    ap.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    args = ap.parse_args(argv)
    params = typed_params(table[args.job], args.param)
    spark = build_session(args.master)
    df = table[args.job](spark, args.base_dir, **params)
    print(publish_parquet(df, f"{args.out_dir.rstrip('/')}/{args.job}"))


if __name__ == "__main__":
    main()
