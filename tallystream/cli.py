"""Command line: list the named jobs, or run one and write its result as Parquet.

    python -m tallystream list
    python -m tallystream run word_totals /data/tables /data/out/word_totals
    python -m tallystream run top_words /data/tables - --master local[8]   # print 20 rows
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("words", "topics", "hashes", "cells", "delivery", "rowops", "streams", "keyed_streams", "audits", "extensions")


def jobs() -> dict:
    """Every public job function of ``tallystream.plans``: name -> (module, function)."""
    found = {}
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"tallystream.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [q for q in params[2:] if q.default is inspect.Parameter.empty]
            if [q.name for q in params[:2]] == ["spark", "base"] and not extra_required:
                found[name] = (m, fn)
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="tallystream")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a job over a folder of <table>.parquet files")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("out", help="output folder for Parquet, or - to print rows")
    run.add_argument("--master", default=None)
    run.add_argument("--mode", default="errorifexists", help="write mode for the output")
    args = p.parse_args(argv)

    table = jobs()
    if args.cmd == "list":
        for name, (mod, fn) in table.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {mod:11s} {doc}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; try: python -m tallystream list", file=sys.stderr)
        return 2
    from tallystream.session import build_session
    spark = build_session(f"tallystream-{args.job}", master=args.master)
    df = table[args.job][1](spark, args.tables)
    if args.out == "-":
        df.show(20, truncate=False)
    else:
        df.write.mode(args.mode).parquet(args.out)
    return 0
