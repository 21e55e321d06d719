"""Fill-in-the-middle examples against a plain version on strings, and the exact way back."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallystream.llm import infill, jobs

UNITS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^.!?\n]*[.!?\n]|[^.!?\n]+", "word": r"[^\x20\x09-\x0D]*[\x20\x09-\x0D]|[^\x20\x09-\x0D]+"}


def expected(doc_id, text, unit, percent=100, suffix_first=50, seed=7):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in infill.MARKERS) or draws[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit,percent", [("line", 100), ("sentence", 100), ("word", 60)])
def test_examples_equal_cut_strings(spark, texts, unit, percent):
    odd = ["\n", "\n\n\n", "é\n€\n𝄞", "no end", "a<P>b\nc", "<\n<S\n<<M\n>", "x" * 3_000_000 + "\nÉ" * 9, "\r\n a. b? c! d"]
    rows = texts + list(enumerate(odd, 1000)) + [(1000, "twice\nthe same id\n"), (None, "no\nid\n")]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in rows], "doc_id long, text string, n_units int, form string")
    made = infill.restore(infill.fill_in_middle(docs, unit, percent))
    got = [(r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output, r.text) for r in made.collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[-1])
    assert sorted(got, key=key) == sorted(((i, *expected(i, t, unit, percent), t or "") for i, t in rows), key=key)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_no_documents(spark, no_documents):
    assert infill.restore(infill.fill_in_middle(no_documents)).count() == 0


def test_ranks_count_values():
    values = np.array([random.Random(3).randrange(5) for _ in range(1000)], dtype=np.uint8)
    matrix, places = infill.WaveletMatrix(values), np.arange(1001)
    for value in range(5):
        assert matrix.rank(value, places).tolist() == [0, *np.cumsum(values == value).tolist()]


def test_job_returns_digests(spark, sf001):
    rows = {r.doc_id: r for r in jobs.infill_examples(spark, sf001).collect()}
    for doc in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        n, form, prefix, middle, output = expected(doc.doc_id, doc.text, "line")
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        assert tuple(rows[doc.doc_id]) == (doc.doc_id, n, form, prefix, middle, digest(output), digest(doc.text or ""))
