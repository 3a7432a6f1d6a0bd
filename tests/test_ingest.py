import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reachlens.plans import ingest as plans
from reachlens.sources import ingest
from reachlens.sources.tables import SchemaMismatchError, read_declared, POSTING_HISTORY_SCHEMA
from reachlens.streaming import history_stream as hs
from tests.helpers import assert_same_rows, data_dir, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loads_match_sql(spark, scratch_dir, folder):
    d = data_dir(folder)
    out = os.path.join(scratch_dir, f"load-{folder}")
    assert_same_rows(plans.load_posting_history(spark, d, out), ingest.LOAD_POSTING_HISTORY_SQL, d)
    assert_same_rows(plans.load_influencers(spark, d, out), ingest.LOAD_INFLUENCERS_SQL, d)
    assert_same_rows(plans.load_fb_posts(spark, d, out), ingest.LOAD_FB_POSTS_SQL, d)


def test_quarantine_partitions_post_ids(spark, scratch_dir):
    d = data_dir("odd")
    out = os.path.join(scratch_dir, "quarantine-law")
    clean = plans.load_posting_history(spark, d, out).collect()
    held = ingest.read_quarantine(spark, f"{out}/quarantine")
    ids_clean = {r.post_id for r in clean}
    ids_held = {r.post_id for r in held.select("post_id").collect()}
    all_ids = {r[0] for r in duck_rows("SELECT DISTINCT post_id FROM posting_history", d)}
    assert not ids_clean & ids_held and ids_clean | ids_held == all_ids
    assert set(r.reason for r in held.collect()) <= {"null_post_date", "out_of_span"}
    again = plans.load_posting_history(spark, d, out)
    assert sorted(again.collect()) == sorted(clean)


def test_declared_schema_mismatch_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad_history")
    spark.range(3).select(F.col("id").cast("int").alias("post_id")).write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_declared(spark, path, POSTING_HISTORY_SCHEMA)


def test_merge_replay_changes_nothing(spark, scratch_dir):
    d = data_dir("odd")
    out = os.path.join(scratch_dir, "merge-replay")
    raw = spark.read.parquet(f"{d}/posting_history.parquet")
    t = int(dt.datetime(2018, 5, 1, tzinfo=dt.timezone.utc).timestamp())
    late = F.unix_seconds("ingested_at") >= t
    ingest.load_history_frame(raw.where(~late), f"{out}/clean", f"{out}/q")
    once = ingest.merge_posting_history(raw.where(late), f"{out}/clean", f"{out}/q", "b1").collect()
    twice = ingest.merge_posting_history(raw.where(late), f"{out}/clean", f"{out}/q", "b1").collect()
    thrice = ingest.merge_posting_history(raw.where(late), f"{out}/clean", f"{out}/q", "b2").collect()
    assert sorted(once) == sorted(twice) == sorted(thrice)
    ids = [r.post_id for r in once]
    assert len(ids) == len(set(ids))


def test_loads_are_catalog_tables(spark):
    for folder in ("odd", "sf0.001", "sf0.001"):
        d = data_dir(folder)
        for load, table in (
            (plans.load_posting_history, "clean_posting_history"),
            (plans.load_influencers, "influencer_profiles"),
            (plans.load_fb_posts, "page_posts"),
        ):
            loaded = load(spark, d)
            named = spark.table(table).select(loaded.columns)
            assert sorted(map(str, named.collect())) == sorted(map(str, loaded.collect()))


def _history(spark, days):
    # Made-up posts, one for each day given.
    at = dt.datetime(2018, 3, 1)
    rows = [(i, 7, d and dt.date.fromisoformat(d), at) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, POSTING_HISTORY_SCHEMA)


@pytest.mark.parametrize("first,later", [(["2018-02-01"], ["2018-02-02", None]), ([None], ["2018-02-02"]), ([], ["2018-02-03"])])
def test_merge_after_a_load_without_valid_or_invalid_rows(spark, scratch_dir, first, later):
    out = os.path.join(scratch_dir, f"edge-{len(first)}-{len(later)}")
    everything = _history(spark, first + later)
    loaded = ingest.load_history_frame(everything.where(F.col("post_id") < len(first)), f"{out}/c", f"{out}/q")
    assert loaded.count() == sum(d is not None for d in first)
    for _ in range(2):
        merged = ingest.merge_posting_history(
            everything.where(F.col("post_id") >= len(first)), f"{out}/c", f"{out}/q", "000000000001"
        )
        assert merged.count() == sum(d is not None for d in first + later)
        assert ingest.read_quarantine(spark, f"{out}/q").count() == sum(d is None for d in first + later)


def _add_wrong_file(spark, folder):
    """A made-up file without ``post_date``, next to a right one."""
    posts = _history(spark, ["2018-02-01", "2018-02-02"])
    posts.where("post_id = 0").coalesce(1).write.mode("append").parquet(folder)
    posts.where("post_id = 1").drop("post_date").coalesce(1).write.mode("append").parquet(folder)


def test_one_wrong_file_of_a_folder_fails_the_load(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "one wrong file")
    _add_wrong_file(spark, folder)
    with pytest.raises(SchemaMismatchError):
        ingest.load_posting_history(spark, folder, f"{folder}-clean", f"{folder}-held")


def test_one_wrong_file_fails_the_stream_before_it_writes(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wrong stream")
    _add_wrong_file(spark, f"{root}/source")
    query = hs.start_clean_history(spark, f"{root}/source", f"{root}/clean", f"{root}/held", f"{root}/progress")
    with pytest.raises(StreamingQueryException, match="differs from declared"):
        query.awaitTermination()
    assert not os.path.exists(f"{root}/clean")


def test_replayed_merge_leaves_the_files_alone_and_a_corrected_one_replaces_them(spark, scratch_dir):
    clean, held = (os.path.join(scratch_dir, f"replay-{name}") for name in ("clean", "held"))
    batch = _history(spark, ["2018-02-01", "2018-02-02", None])
    ingest.load_history_frame(batch.where("post_id = 0"), clean, held)
    later = batch.where("post_id > 0")
    files = [sorted(ingest.merge_posting_history(later, clean, held, "b").inputFiles()) for _ in range(2)]
    assert files[0] == files[1]
    corrected = later.withColumn("influencer_id", F.lit(8).cast("bigint"))
    rows = ingest.merge_posting_history(corrected, clean, held, "b").collect()
    assert sorted((r.post_id, r.influencer_id) for r in rows) == [(0, 7), (1, 8)]
