"""Search by sorted lists against scores of all pairs."""

import math
import random

import pytest

from tallystream.llm import jobs, sorted_lists


def expected(vectors, queries, k=5):
    """Scores of all pairs in Python's unbounded integers."""
    whole = lambda v: None if not v or any(x is None or not math.isfinite(x) for x in v) else [math.floor(256 * x) for x in v]
    usable = [(i, w) for i, v in vectors if i is not None and (w := whole(v))]
    found = []
    for q, v in queries:
        if q is not None and (w := whole(v)):
            scores = [(-sum(a * b for a, b in zip(w, x)), i) for i, x in usable if i != q and len(x) == len(w)]
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def search(spark, vectors, queries, **options):
    kind = "vec_id long, vector array<double>, score int, part string"
    frames = [spark.createDataFrame([(i, v, 1, "x") for i, v in rows], kind) for rows in (vectors, queries)]
    return sorted(map(tuple, sorted_lists.top_inner_products(*frames, **options).collect()))


@pytest.mark.parametrize("size", [1.0, 1e4, 1e6])
def test_equals_all_pairs(spark, monkeypatch, size):
    """Made-up vectors with ties, repeated rows, other lengths and unusable ones, over several blocks and parts."""
    rnd = random.Random(5)
    draw = lambda n: [rnd.gauss(0, 1) * size for _ in range(n)]
    rows = [(i, draw(12)) for i in range(900)]
    rows += [(1000 + i, list(rows[i % 3][1])) for i in range(30)] + [(2000 + i, draw(3)) for i in range(4)]
    rows += [(3000, None), (3001, []), (3002, [None] * 12), (3003, [math.nan] * 12), (3004, [math.inf] * 12), (None, draw(12)), (3005, [0.0] * 12)]
    rows += [rows[7]]
    queries = [r for r in rows[:-1] if r[0] is None or r[0] % 50 < 2]
    monkeypatch.setattr(sorted_lists, "PART_ROWS", 64)
    monkeypatch.setattr(sorted_lists, "BLOCK_ROWS", 200)
    monkeypatch.setattr(sorted_lists, "CHUNK_ROWS", 10)
    assert search(spark, rows, queries) == expected(rows, queries)


def test_few_and_no_vectors(spark):
    rows = [(1, [1.0, 0.5]), (2, [0.5, -1.0]), (3, [-0.001, 0.0])]
    assert search(spark, rows, rows) == expected(rows, rows)
    assert search(spark, rows[:1], rows[:1]) == search(spark, [], rows) == search(spark, rows, []) == []


def test_too_long_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.5]), (2, [1e300, 0.0]), (3, [2.0, 1.0])]
    assert search(spark, rows, rows) == expected([rows[0], rows[2]], [rows[0], rows[2]])


def test_job_equals_all_pairs(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    got = sorted(map(tuple, jobs.nearest_embeddings(spark, sf001).collect()))
    assert got == expected(rows, [r for r in rows if r[0] % 50 == 0])
