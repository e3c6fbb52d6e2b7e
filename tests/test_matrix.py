from pyspark.sql import functions as F

from scorewright.operators.frame import FeatureFrame
from scorewright.plans.matrix import split_parts


def test_parts_of_a_small_matrix_lie_in_few_partitions(spark):
    rows = spark.range(200, numPartitions=64).select(
        F.col("id").alias("SK_ID_CURR"), (F.col("id") % 4 == 0).cast("long").alias("_f0"), F.when(F.col("id") % 5 > 0, F.col("id") * 1.0).alias("_f1")
    )
    train, test = split_parts(FeatureFrame(rows, "SK_ID_CURR", [("_f0", "TARGET"), ("_f1", "x")]))
    assert train.df.rdd.getNumPartitions() < 64 and test.df.rdd.getNumPartitions() < 64
    assert (train.df.count(), test.df.count()) == (140, 60)
    known = sorted(r["_f1"] for r in train.df.collect() if r["SK_ID_CURR"] % 5)
    median = (known[(len(known) - 1) // 2] + known[len(known) // 2]) / 2
    assert {r["_f1"] for part in (train, test) for r in part.df.collect() if r["SK_ID_CURR"] % 5 == 0} == {median}
