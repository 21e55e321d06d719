"""Every stage of the corpus pipeline on documents with odd rows, and a run that is stopped and resumed."""

import collections
import os
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

SHARED = "This long line, made up for the test, stands in many documents."


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    """Real documents, and made-up ones: with a benchmark passage, a shared line, near copies, repeated rows and no id."""
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text), key=len)
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [(None, item), (None, prose), (10**6, item), (10**6 + 1, prose), (10**6 + 1, prose), (10**6 + 2, prose + " more"), (10**6 + 3, None), (10**6 + 4, "")]
    rows += [(2 * 10**6 + i, f"{SHARED}\nbut {i} is its own") for i in range(6)]
    own = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("x")})
    real = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    # Further columns have names that stages might use themselves.
    return real.union(own).withColumns({"n_lines": F.lit(99), "n_dropped": F.lit("x"), "row": F.lit(1.5), "kept": F.lit(7), "component_id": F.col("doc_id")}).cache()


def counts(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_drop_rows_without_id(spark, docs, folder, name, stage):
    kept = stage(spark, docs, folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    before, after = counts(docs), counts(kept)
    assert all(r[0] is not None for r in after)
    ids = {r[0] for r in after}
    if name == "shared_lines":
        assert ids == {r[0] for r in before} - {None} and all(r[4:8] == (99, "x", 1.5, 7) for r in after)
        assert [r[0] for r in after if SHARED in (r[1] or "")] == [2 * 10**6 + 5]
    else:
        assert all(n <= before[r] for r, n in after.items())
    if name == "near_duplicates":
        assert 10**6 + 2 not in ids and {10**6 + 3, 10**6 + 4} <= ids
        assert sum(n for r, n in after.items() if r[0] == 10**6 + 1) == 1
        assert max(after.values()) == 1
    if name == "benchmark":
        assert 10**6 not in ids and 10**6 + 1 in ids


def test_a_stopped_run_goes_on_after_its_last_stage(spark, folder, monkeypatch):
    out, calls = os.path.join(tempfile.mkdtemp(prefix="run-"), "corpus"), []

    def stage(name):
        def run(spark, docs, sf_dir):
            calls.append(name)
            if calls == ["one", "two"]:
                raise RuntimeError("stopped")
            return docs.where("doc_id % 2 = 0") if name == "one" else docs.select("doc_id")
        return run
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(n, stage(n)) for n in ("one", "two")])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, out)
    result = corpus_pipeline.run(spark, folder, out)
    assert calls == ["one", "two", "two"]
    assert result.columns == ["doc_id"] and all(r.doc_id % 2 == 0 for r in result.collect())


def test_tokens(spark, docs, folder):
    rows = corpus_pipeline.encode(spark, docs.where("doc_id is null or doc_id >= 1000000"), folder).collect()
    assert all(r.doc_id is not None and len(r.ids) == 4 * r.n_tokens for r in rows) and len(rows) == 12
