"""Jobs whose result DuckDB cannot state, checked against plain Python over the same tables."""

import datetime
import json
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from tallystream.plans import cells, delivery, hashes, rowops, topics, words


def _table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def _distinct_records(base):
    seen = {}
    for r in _table(base, "topic_records"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


def _dec(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_string_and_position_decode(spark, base):
    recs = _distinct_records(base)
    got = Counter(r.msg for r in topics.topic_string_decode(spark, base).collect())
    assert got == Counter(_dec(r["value"]) for r in recs.values())
    pos = {(r.topic, r.partition, r.offset): r.msg for r in topics.topic_decode_with_position(spark, base).collect()}
    assert pos == {k: _dec(r["value"]) for k, r in recs.items()}
    kv = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in topics.topic_key_value_decode(spark, base).collect()}
    assert kv == {k: (_dec(r["key"]), _dec(r["value"])) for k, r in recs.items()}
    raw = Counter(None if r.bytes is None else bytes(r.bytes) for r in topics.topic_raw_decode(spark, base).collect())
    assert raw == Counter(None if r["value"] is None else bytes(r["value"]) for r in recs.values())


def test_multi_row_decode(spark, base):
    exp = {}
    for k, r in _distinct_records(base).items():
        text = _dec(r["value"])
        if text is None:
            continue
        for i, line in enumerate(x for x in text.split("\n") if x != ""):
            exp[(*k, i)] = line
    got = {(r.topic, r.partition, r.offset, r.line_no): r.line
           for r in topics.topic_multi_row_decode(spark, base).collect()}
    assert got == exp


def test_payload_quarantine(spark, base):
    exp = {}
    for k, r in _distinct_records(base).items():
        v = r["value"]
        if v is None:
            exp[k] = ("tombstone", None)
            continue
        try:
            exp[k] = ("ok", bytes(v).decode("utf-8"))
        except UnicodeDecodeError:
            exp[k] = ("invalid_utf8", None)
    got = {(r.topic, r.partition, r.offset): (r.status, r.msg)
           for r in topics.invalid_payload_quarantine(spark, base).collect()}
    assert got == exp


def test_key_share_and_key_word_totals(spark, base):
    recs = _distinct_records(base).values()
    by_key = Counter(None if r["key"] is None else bytes(r["key"]) for r in recs)
    n = sum(by_key.values())
    got = {(r.key, r.records): r.share for r in topics.producer_key_share(spark, base).collect()}
    assert {k for k in got} == {(_dec(k), c) for k, c in by_key.items()}
    for (k, c), share in got.items():
        assert math.isclose(share, c / n)
    exp = Counter()
    for r in recs:
        for w in brute.java_split(_dec(r["value"])):
            exp[(_dec(r["key"]), w)] += 1
    got_words = {(r.key, r.word): r["count"] for r in topics.key_word_totals(spark, base).collect()}
    assert got_words == dict(exp)
    tot = Counter()
    for r in recs:
        tot.update(brute.java_split(_dec(r["value"])))
    assert {r.word: r["count"] for r in topics.topic_word_totals(spark, base).collect()} == dict(tot)


def _text_or_null(b):
    t = _dec(b)
    return "null" if t is None else t


def test_reformat_and_resume(spark, base):
    recs = {k: r for k, r in _distinct_records(base).items() if k[0] == "text-in"}
    got = {(r.src_partition, r.src_offset): (r.topic, r.key, r.value) for r in topics.topic_reformat(spark, base).collect()}
    assert got == {(k[1], k[2]): ("text-out", None, "I'm " + _text_or_null(r["value"]) + " !")
                   for k, r in recs.items()}
    offs = [o for o in _table(base, "consumer_offsets") if o["group_id"] == "reformat-app" and o["topic"] == "text-in"]
    saved = {}
    for o in offs:
        key = o["partition"]
        cand = (o["committed_at"], o["committed_offset"])
        if key not in saved or cand > saved[key]:
            saved[key] = cand
    first, end = {}, {}
    for (t, p, off) in recs:
        first[p] = min(first.get(p, off), off)
        end[p] = max(end.get(p, off + 1), off + 1)
    start = {}
    for p in first:
        s = saved.get(p)
        start[p] = s[1] if s is not None and first[p] <= s[1] <= end[p] else first[p]
    resumed = {(r.src_partition, r.src_offset) for r in topics.topic_resume_reformat(spark, base).collect()}
    assert resumed == {(k[1], k[2]) for k in recs if k[2] >= start[k[1]]}


def test_wide_column_upsert_and_readback(spark, base):
    current = {}
    for c in _table(base, "cell_snapshot"):
        k = (c["row_key"], c["family"], c["qualifier"])
        if k not in current or c["version"] > current[k][0]:
            current[k] = (c["version"], bytes(c["value"]))
    table = {k: v[1] for k, v in current.items()}
    writes = _table(base, "cell_writes")
    latest = {}
    for w in writes:
        if w["word"] is None:
            continue
        cells_ = [("word", w["word"].encode("utf-8"))]
        if w["count"] is not None:
            cells_.append(("count", int(w["count"]).to_bytes(8, "big", signed=True)))
        for q, v in cells_:
            k = (w["word"], "cf", q)
            if k not in latest or w["seq"] > latest[k][0]:
                latest[k] = (w["seq"], v)
    table.update({k: v[1] for k, v in latest.items()})
    got = {(r.row_key, r.family, r.qualifier): bytes(r.value) for r in cells.wide_column_upsert(spark, base).collect()}
    assert got == table
    exp_rb = {}
    for w in writes:
        if w["word"] is not None and (w["word"], "cf", "count") in table:
            v = table[(w["word"], "cf", "count")]
            exp_rb[w["seq"]] = (w["word"], "count", int.from_bytes(v, "big", signed=True) if len(v) == 8 else None)
    got_rb = {r.seq: (r.word, r.columnName, r.columnValue) for r in cells.wide_column_readback(spark, base).collect()}
    assert got_rb == exp_rb


def test_cell_value_decode(spark, base):
    snap = _table(base, "cell_snapshot")
    got = {(r.row_key, r.family, r.qualifier, r.version): (r.as_text, r.as_long, r.byte_len)
           for r in cells.cell_value_decode(spark, base).collect()}
    exp = {}
    for c in snap:
        v = bytes(c["value"])
        exp[(c["row_key"], c["family"], c["qualifier"], c["version"])] = (
            v.decode("utf-8", errors="replace"), int.from_bytes(v, "big", signed=True) if len(v) == 8 else None, len(v))
    assert got == exp


def _settle(base):
    msgs = {m["msg_id"]: m for m in _table(base, "delivery_messages")}
    reports = {}
    for a in _table(base, "delivery_attempts"):
        reports.setdefault(a["msg_id"], []).append(a)
    out = {}
    for mid, m in msgs.items():
        reps = reports.get(mid, [])
        by_att = {}
        for r in reps:
            by_att.setdefault(r["attempt"], []).append(r)
        fails, status, settle = 0, "pending", None
        for att in sorted(by_att):
            ok = any(r["ok"] for r in by_att[att])
            if ok:
                status, settle = "delivered", att
                break
            fails += 1
            if fails == 2:
                status, settle = "dead", att
                break
        out[mid] = (status, settle, fails, by_att, m)
    return out


def test_dead_letters_and_retry_schedule(spark, base):
    st = _settle(base)
    exp_dead = {}
    exp_due = {}
    for mid, (status, settle, fails, by_att, m) in st.items():
        if status == "dead":
            failed = [r for r in by_att[settle] if not r["ok"]]
            first = min(failed, key=lambda r: (r["reported_at"], r["error"] is not None, r["error"] or ""))
            exp_dead[mid] = (m["payload"], first["reported_at"], first["error"])
        if status == "pending":
            if fails == 0:
                exp_due[mid] = (0, m["enqueued_at"])
            else:
                last_att = max(a for a, rs in by_att.items() if not any(r["ok"] for r in rs))
                last = max(r["reported_at"] for r in by_att[last_att] if not r["ok"])
                delay = min(60.0, 1.0 * 2 ** (fails - 1))
                exp_due[mid] = (fails, last + datetime.timedelta(seconds=delay))
    got_dead = {r.msg_id: (r.payload, r.dead_at, r.last_error) for r in delivery.dead_letter_table(spark, base).collect()}
    strip = lambda d: {k: tuple(x.replace(tzinfo=None) if isinstance(x, datetime.datetime) else x for x in v)
                       for k, v in d.items()}
    assert strip(got_dead) == strip(exp_dead)
    got_due = {r.msg_id: (r.failures, r.due_at) for r in delivery.retry_schedule(spark, base).collect()}
    assert strip(got_due) == strip(exp_due)


def test_state_export_parses_back(spark, base):
    rows = {(r["store"], r["field"]): (r["value"], r["txid"], r["prev"]) for r in _table(base, "hash_state")}
    got = {}
    for r in hashes.state_export_json(spark, base).collect():
        j = json.loads(r.state)
        assert set(j) == {"value", "txid", "prev"}
        got[(r.store, r.field)] = (j["value"], j["txid"], j["prev"])
    assert got == rows


def test_sentence_generator_is_uniform_and_repeatable(spark, sf001):
    n, seed = 30000, 5
    a = rowops.sentence_generator(spark, sf001, seed=seed, n=n)
    rows = a.collect()
    assert sorted(r.seq for r in rows) == list(range(n))
    pool = {r["phrase_id"]: r["phrase"] for r in _table(sf001, "phrase_pool")}
    assert all(pool[r.phrase_id] == r.sentence for r in rows)
    counts = Counter(r.phrase_id for r in rows)
    p = len(pool)
    tol = 5 * math.sqrt(n / p * (1 - 1 / p))
    assert all(abs(counts.get(k, 0) - n / p) <= tol for k in pool)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r.seq: r.phrase_id for r in rowops.sentence_generator(spark, sf001, seed=seed, n=n).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == {r.seq: r.phrase_id for r in rows}


def test_sampled_tap_lines_are_real_totals(spark, sf001):
    totals = {r.word: r["count"] for r in words.word_totals(spark, sf001).collect()}
    lines = [r.line for r in words.sampled_tap(spark, sf001).collect()]
    n, f = len(totals), 0.01
    assert abs(len(lines) - n * f) <= 5 * math.sqrt(n * f * (1 - f))
    seen = set()
    for line in lines:
        w, c = line.rsplit(" -> ", 1)
        assert totals[w] == int(c) and w not in seen
        seen.add(w)


def test_merge_streams_counts(spark, sf001):
    n = len(_table(sf001, "sentence_batches")) + len(_table(sf001, "topic_records"))
    assert topics.merge_streams(spark, sf001).count() == n


def test_distinct_records_keep_one_copy_of_each_position(spark, base):
    from tallystream.sources import topic as tp
    from tallystream.sources.tables import read_table
    raw = read_table(spark, base, "topic_records")
    for cols in (["value"], ["key", "value", "timestamp"]):
        assert tp.distinct_records(raw, cols).count() == len(_distinct_records(base))
