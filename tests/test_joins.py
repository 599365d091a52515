from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from fareline.operators import joins
from tests.builders import rows


def test_shuffle_join_spreads_skewed_key_across_partitions(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    set_conf("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") < 6000, -1).otherwise(col("id"))
    )
    joined_df = joins.with_group_aggregates(skewed_df, "key", ["id"], size=count("*"))
    assert rows(joined_df.groupBy("size").count()) == [(6000, 6000), (None, 3000)]
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        < 2000
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    set_conf("spark.sql.adaptive.enabled", False)
    duplicates_df = spark.range(6000, numPartitions=30).select(
        (col("id") * 0).alias("key"), lit("same").alias("value")
    )
    lookup_df = spark.createDataFrame([(0, "found")], "key bigint, label string")
    joined_df = joins.salted_join(duplicates_df, lookup_df, "key", ["value"])
    assert rows(joined_df.groupBy("key", "value", "label").count()) == [
        (0, "same", "found", 6000)
    ]
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        <= 2000
    )
