from pyspark.sql import functions as F

from tallystream.operators import partitioning as pt


def _keys_per_partition(df, col):
    return [sorted({r[col] for r in part}) for part in df.rdd.glom().collect()]


def test_by_key_colocates_keys(spark):
    df = spark.range(400).select((F.col("id") % 13).alias("k"), "id")
    parts = _keys_per_partition(pt.by_key(df, 5, ["k"]), "k")
    seen = [k for p in parts for k in p]
    assert len(seen) == len(set(seen)) == 13


def test_batch_global_keeps_batches_together(spark):
    df = spark.range(300).select((F.col("id") % 7).alias("batch_id"), "id")
    parts = _keys_per_partition(pt.batch_global(df, 4), "batch_id")
    seen = [k for p in parts for k in p]
    assert len(seen) == len(set(seen)) == 7


def test_direct_targets_and_copies(spark):
    df = spark.range(100).select((F.col("id") % 5).alias("k"), "id")
    parts = _keys_per_partition(pt.direct(df, 4, F.col("k")), "k")
    assert parts == [[0, 4], [1], [2], [3]]
    assert pt.direct(df, 4, F.array(F.col("k"), F.col("k") + 1)).count() == 200


def test_to_all_shuffle_single_partial(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), "id")
    copies = pt.to_all(df, 3)
    assert copies.count() == 300
    assert sorted(len(p) for p in copies.rdd.glom().collect()) == [100, 100, 100]
    assert pt.shuffle(df, 6).rdd.getNumPartitions() == 6
    assert pt.single(df).rdd.getNumPartitions() == 1
    hot = spark.createDataFrame([("hot", i) for i in range(200)], "k STRING, v INT")
    spread = [len(p) for p in pt.partial_key(hot, 8, ["k"], choices=2).rdd.glom().collect() if p]
    assert len(spread) == 2 and sum(spread) == 200
