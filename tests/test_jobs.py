import os

from reachlens import jobs
from tests.helpers import data_dir


def test_catalogue_lists_plan_jobs():
    names = set(jobs.catalogue())
    assert {"interest_entropy", "cluster_posts", "predict_history", "load_posting_history"} <= names
    assert "history_population" not in names


def test_runner_writes_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "runner-entropy")
    df = jobs.main(["interest_entropy", "--data", data_dir("sf0.001"), "--out", out], spark=spark)
    assert spark.read.parquet(out).count() == df.count() > 0


def test_runner_passes_parameters(spark):
    df = jobs.main(
        ["posts_in_date_range", "--data", data_dir("sf0.001"), "--set", "start=2018-03-01", "--set", "end=2018-03-02"],
        spark=spark,
    )
    assert {str(r.post_date) for r in df.collect()} == {"2018-03-01", "2018-03-02"}
    assert jobs.parameter("clusters=[0, 3]") == ("clusters", [0, 3])
