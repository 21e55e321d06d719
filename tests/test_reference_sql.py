"""Each job that has reference SQL (a ``NAME_SQL`` constant beside it) equals it in DuckDB."""

import datetime
import importlib
import os
from decimal import Decimal

import duckdb
import pytest

MODULES = ["words", "topics", "hashes", "cells", "delivery", "rowops", "audits"]
TABLES = ["topic_records", "consumer_offsets", "sentence_batches", "lookup_requests", "cell_writes",
          "cell_snapshot", "hash_state", "delivery_messages", "delivery_attempts", "phrase_pool",
          "documents", "benchmark"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tallystream.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    base = os.path.join(data_root, "sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("fn,sql", _pairs())
def test_job_equals_reference_sql(spark, sf001, duck, fn, sql):
    got = sorted((tuple(_norm(v) for v in r) for r in fn(spark, sf001).collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall()), key=_key)
    assert len(got) == len(exp)
    assert got == exp
