"""Jobs that write several named outputs: every input row lands in exactly one of them."""

import os
import tempfile

from pyspark.sql import functions as F

from tallystream.operators import delivery as dv
from tallystream.operators.rows import write_routes
from tallystream.plans import cells, topics
from tallystream.sources.tables import read_table


def test_routed_writes_cover_every_row(spark, sf001):
    routed = cells.routed_writes(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "routes")
    write_routes(routed, out)
    back = spark.read.parquet(out)
    assert sorted(r.route for r in back.select("route").distinct().collect()) == ["quarantine", "upsert"]
    assert back.count() == routed.count() == read_table(spark, sf001, "cell_writes").distinct().count()
    bad = back.filter(F.col("route") == "upsert").filter(F.col("word").isNull() | F.col("count").isNull()).count()
    assert bad == 0


def test_payload_routes(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    paths = topics.write_payload_routes(spark, sf001, os.path.join(out, "payloads"))
    ok = spark.read.parquet(paths["ok"])
    bad = spark.read.parquet(paths["quarantine"])
    status = topics.invalid_payload_quarantine(spark, sf001)
    assert ok.count() == status.filter("status = 'ok'").count()
    assert bad.count() == status.filter("status != 'ok'").count()
    assert bad.filter("status = 'invalid_utf8' AND value IS NULL").count() == 0


def test_settlement_tables(spark, sf001):
    msgs = read_table(spark, sf001, "delivery_messages")
    att = read_table(spark, sf001, "delivery_attempts")
    out = tempfile.mkdtemp(prefix="run-")
    paths = dv.write_settlement(msgs, att, os.path.join(out, "settled"))
    n = {k: spark.read.parquet(p).count() for k, p in paths.items()}
    status = dv.delivery_status(msgs, att)
    assert n["delivered"] + n["dead_letter"] + n["pending"] == msgs.count()
    assert n["dead_letter"] == status.filter("status = 'dead'").count()
    unknown = att.join(msgs.select("msg_id"), "msg_id", "left_anti").distinct().count()
    assert n["rejected"] == unknown


def test_resume_reformat_saves_next_positions(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "resume")
    paths = topics.write_resume_reformat(spark, sf001, out)
    rows = spark.read.parquet(paths["output"])
    pos = {(r.topic, r.partition): r.committed_offset for r in spark.read.parquet(paths["positions"]).collect()}
    ends = {(("text-in"), r.src_partition): r.m + 1
            for r in rows.groupBy("src_partition").agg(F.max("src_offset").alias("m")).collect()}
    assert pos == ends
    assert all(r.group_id == "reformat-app" for r in spark.read.parquet(paths["positions"]).collect())


def test_upsert_writes_table_and_quarantine(spark, sf001):
    from tallystream.state import wide_column as wc
    snap = read_table(spark, sf001, "cell_snapshot")
    writes = read_table(spark, sf001, "cell_writes")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "cells")
    paths = wc.write_upsert(snap, writes, out, version=1)
    assert spark.read.parquet(paths["table"]).count() == cells.wide_column_upsert(spark, sf001).count()
    assert spark.read.parquet(paths["quarantine"]).count() == writes.filter("word IS NULL").count()
