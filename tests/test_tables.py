import pytest

from reachlens.sources.tables import name_table, save_as_table


def _numbers(spark, n):
    return spark.range(n).selectExpr("id AS page_id", "concat('m', id % 3) AS message")


def test_saving_again_replaces_the_table_and_leaves_the_old_files(spark):
    first = save_as_table(_numbers(spark, 500), "numbers_test", 32)
    assert sorted(first.collect()) == sorted(_numbers(spark, 500).collect())
    before = spark.read.parquet(*first.inputFiles())
    for _ in range(2):
        again = save_as_table(_numbers(spark, 400), "numbers_test", 32)
        assert again.count() == spark.table("numbers_test").count() == 400
        assert len(again.inputFiles()) == 32
    assert before.count() == 500
    assert [t.name for t in spark.catalog.listTables()].count("numbers_test") == 1


def test_a_table_may_change_its_columns_and_a_view_of_its_name_is_ignored(spark):
    save_as_table(_numbers(spark, 5), "columns_test")
    spark.range(3).createOrReplaceTempView("columns_test")
    try:
        other = save_as_table(spark.range(7).selectExpr("id AS n"), "columns_test")
        assert (other.columns, other.count()) == (["n"], 7)
    finally:
        spark.catalog.dropTempView("columns_test")


def test_a_managed_table_is_not_replaced(spark, scratch_dir):
    spark.range(3).write.saveAsTable("owned_test")
    spark.range(2).write.parquet(f"{scratch_dir}/owned")
    with pytest.raises(ValueError):
        name_table(spark, "owned_test", f"{scratch_dir}/owned")
    assert spark.table("owned_test").count() == 3
