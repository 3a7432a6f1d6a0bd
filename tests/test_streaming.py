import datetime as dt
import os
import tempfile

from reachlens.sources import ingest
from reachlens.streaming import history_stream as hs

SCHEMA = "post_id bigint, influencer_id bigint, post_date date, ingested_at timestamp"


def _rows(*items):
    return [(p, i, dt.date.fromisoformat(d) if d else None, dt.datetime(2018, 8, 1, 12)) for p, i, d in items]


def _drop(spark, source, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_stream_restart_late_and_repeated_records(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source = os.path.join(root, "source")
    first = _rows((1, 10, "2018-07-01"), (2, 10, "2018-07-01"), (3, 11, None), (4, 11, "2018-07-02"))
    second = _rows((1, 10, "2018-07-01"), (5, 10, "2018-02-01"), (6, 12, "2018-08-09"), (7, 11, "2018-07-02"))
    paths = {k: os.path.join(root, k) for k in ("clean", "quarantine", "ck", "changes", "ck2")}

    def run_clean():
        hs.start_clean_history(spark, source, paths["clean"], paths["quarantine"], paths["ck"],
                               files_per_batch=1).awaitTermination()

    def run_counts():
        hs.start_daily_counts(spark, source, paths["changes"], paths["ck2"],
                              files_per_batch=1).awaitTermination()

    _drop(spark, source, first)
    run_clean()
    run_counts()
    _drop(spark, source, second)
    run_clean()
    run_counts()
    run_clean()

    clean = sorted(r.post_id for r in ingest.read_clean(spark, paths["clean"]).collect())
    assert clean == [1, 2, 4, 5, 7]
    held = {r.post_id: r.reason for r in ingest.read_quarantine(spark, paths["quarantine"]).collect()}
    assert held == {3: "null_post_date", 6: "out_of_span"}

    counts = {(r.influencer_id, str(r.post_date)): r.n_posts for r in hs.daily_counts(spark, paths["changes"]).collect()}
    assert counts == {
        (10, "2018-07-01"): 2,
        (10, "2018-02-01"): 1,
        (11, "2018-07-02"): 2,
        (12, "2018-08-09"): 1,
    }


def test_state_has_few_partitions(spark):
    """A session's many shuffle partitions would each keep a state that every micro-batch opens."""
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _drop(spark, f"{root}/source", _rows((1, 10, "2018-07-01"), (2, 10, "2018-07-02")))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        hs.start_active_days(spark, f"{root}/source", f"{root}/days", f"{root}/ck").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [name for name in os.listdir(f"{root}/ck/state/0") if name.isdigit()]
    assert len(partitions) <= 2 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(f"{root}/days").count() == 2
