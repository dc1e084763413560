"""What the session settings do to large shuffles."""

from pyspark.sql import functions as F

from statmart.session import configure


def test_a_large_grouping_gets_more_tasks_than_the_session_default(spark):
    configure(spark)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        groups = spark.range(2_000_000).groupBy(F.xxhash64("id").alias("key")).count()
        assert groups.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set(size, before)
