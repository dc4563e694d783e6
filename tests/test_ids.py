"""Dense new ids: base + rank in key order, unique and gap-free for any partitioning."""

from pyspark.sql import functions as F

from cadenza.functions.ids import assign_ids


def test_ids_are_dense_unique_and_follow_the_key_order(spark):
    n = 200_000
    rows = spark.range(n).select(F.col("id").alias("v"), ((F.col("id") * 7919) % n).alias("key")).repartition(11)
    numbered = assign_ids(rows, ["key"], 1000, "new_id", num_partitions=16)
    got = numbered.agg(F.min("new_id"), F.max("new_id"), F.count_distinct("new_id"),
                       F.sum((F.col("new_id") != F.col("key") + 1001).cast("int"))).first()
    assert tuple(got) == (1001, 1000 + n, n, 0)


def test_composite_keys_and_empty_input(spark):
    df = spark.createDataFrame([("b", 2), ("a", 9), ("b", 1), ("a", 1)], "s string, i int")
    got = sorted((r.s, r.i, r.new_id) for r in assign_ids(df, ["s", "i"], 0, "new_id").collect())
    assert got == [("a", 1, 1), ("a", 9, 2), ("b", 1, 3), ("b", 2, 4)]
    assert assign_ids(df.filter("i > 100"), ["s"], 5, "new_id").count() == 0
