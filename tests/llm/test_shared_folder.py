"""Tables written between the steps of an operator."""

from statmart.llm.shared_folder import CLEANUP, written


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_a_written_table_leaves_no_shuffle_files(spark):
    counts = spark.range(10_000).selectExpr("id % 100 AS k").groupBy("k").count()
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP)
    table = written(counts, spark, "counts")
    assert not shuffle_files(spark) - before
    assert spark.conf.get(CLEANUP) == setting
    assert table.count() == 100 and {r["count"] for r in table.collect()} == {100}
