from reachlens import config


def test_shared_dir_and_run_paths(spark):
    shared = config.shared_dir(spark)
    assert shared and not shared.endswith("/")
    a, b = config.run_path(spark, "job"), config.run_path(spark, "job")
    assert a != b and a.startswith(f"{shared}/reachlens/job/")
    assert config.ensure_checkpoint_dir(spark)


def test_checkpoint_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS x")
    cut = config.checkpoint(df)
    assert sorted(r.x for r in cut.collect()) == list(range(0, 20, 2))

