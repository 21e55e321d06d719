import os
import subprocess
import sys
import tempfile

from tallystream.cli import jobs

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_every_job_is_listed():
    names = set(jobs())
    for expected in ("word_totals", "opaque_hash_totals", "topic_reformat", "delivery_status",
                     "word_totals_stream", "store_adapter_sync", "wide_column_upsert"):
        assert expected in names
    assert len(names) >= 70
    assert "write_payload_routes" not in names


def test_run_writes_parquet(data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "top")
    env = dict(os.environ, PYTHONPATH=REPO)
    r = subprocess.run([sys.executable, "-m", "tallystream", "run", "top_words",
                        os.path.join(data_root, "sf0.001"), out, "--master", "local[2]"],
                       cwd=REPO, env=env, capture_output=True, text=True, timeout=600)
    assert r.returncode == 0, r.stderr[-2000:]
    import pyarrow.parquet as pq
    t = pq.read_table(out)
    assert t.column_names == ["rank", "word", "count"] and 0 < t.num_rows <= 100
