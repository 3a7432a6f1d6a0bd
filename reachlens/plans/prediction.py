"""Next-day activity prediction jobs over the input tables in ``data_dir``."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens import config
from reachlens.operators import features as ft
from reachlens.operators import prediction as pr
from reachlens.operators.profiles import clean_profiles
from reachlens.sources.tables import read_table, write_table

LABEL_DAY_CUTOFF = ft.CUTOFF
SCORING_CUTOFF = dt.date(2018, 8, 1)
MONTH_ENDS = tuple(dt.date(2018, month, 1) - dt.timedelta(days=1) for month in range(3, 9))
# Forests keep a number per tree for every row of a task, so tables of more rows get more tasks.
ROWS_PER_TASK = 50_000
EXAMPLE_COLUMNS = [
    "influencer_id", "label", "num_interests", "num_languages", "first_interest",
    "days_since_last_post", "n_posts", "split",
]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "influencers"), read_table(spark, data_dir, "posting_history")


def _checkpointed(rows: DataFrame, influencers: DataFrame) -> DataFrame:
    """The checkpoint of a training table with a row per influencer, at most about :data:`ROWS_PER_TASK` in a partition.

    A shuffle's own partitions are as few as the cluster has cores, and grow with the table.
    """
    n = -(-influencers.count() // ROWS_PER_TASK)
    if n > rows.sparkSession.sparkContext.defaultParallelism:
        # Trees sample by partition and row, so the order is fixed as well.
        rows = rows.repartition(n, "influencer_id").sortWithinPartitions("influencer_id")
    return config.checkpoint(rows)


def examples(spark: SparkSession, data_dir: str, cutoff=LABEL_DAY_CUTOFF, horizon_days: int = 1) -> DataFrame:
    """The checkpointed training table: one row per influencer (age kept for extra features)."""
    influencers, history = _inputs(spark, data_dir)
    return _checkpointed(ft.training_examples(influencers, history, cutoff, horizon_days), influencers)


def history_population(rows: DataFrame) -> DataFrame:
    """Influencers with at least one post up to the cutoff: the history models' rows."""
    return rows.where(F.col("n_posts") > 0)


def next_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 if the influencer posts on the day after the cutoff, else 0; every influencer."""
    influencers, history = _inputs(spark, data_dir)
    return ft.next_day_labels(influencers, history)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influencers per next-day label."""
    return next_day_labels(spark, data_dir).groupBy("label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_influencers")
    )


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest and language counts and the first interest per influencer."""
    return ft.profile_features(read_table(spark, data_dir, "influencers"))


def history_features(
    spark: SparkSession, data_dir: str, cutoff=LABEL_DAY_CUTOFF, keep_inactive: bool = False
) -> DataFrame:
    """Days since the last post and post count, from history up to the cutoff."""
    influencers, history = _inputs(spark, data_dir)
    return ft.history_features(influencers, history, cutoff, keep_inactive)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded hash split of influencers, about 70% train."""
    return ft.train_test_split(read_table(spark, data_dir, "influencers"))


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, profile features, point-in-time history features and split per influencer."""
    influencers, history = _inputs(spark, data_dir)
    return ft.training_examples(influencers, history).select(*EXAMPLE_COLUMNS)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile features and split per influencer, from the profiles alone."""
    split = ft.split_of(ft.hash_bucket("influencer_id", ft.SPLIT_SEED))
    return profile_features(spark, data_dir).withColumn("split", split)


def label_examples(
    spark: SparkSession, data_dir: str, cutoff=LABEL_DAY_CUTOFF, horizon_days: int = 1
) -> DataFrame:
    """The checkpointed rows of the profile models: label, profile features and split.

    Of the posting history only the days of the label are read.
    """
    influencers, history = _inputs(spark, data_dir)
    return _checkpointed(ft.with_labels(_profiles(spark, data_dir), history, cutoff, horizon_days), influencers)


def interest_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-frequency index of first interests; K for null or unseen values."""
    index, _ = ft.category_index(_profiles(spark, data_dir))
    return index


def first_interest_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator list of each influencer's first interest over the train categories."""
    rows = _profiles(spark, data_dir)
    index, k = ft.category_index(rows)
    return ft.one_hot(rows, index, k)


def history_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four history-model features as doubles, with label and split."""
    rows = history_population(ft.training_examples(*_inputs(spark, data_dir)))
    return rows.select(
        "influencer_id",
        F.array(*[F.col(c).cast("double") for c in pr.HISTORY_FEATURES]).alias("features"),
        "label",
        "split",
    )


def _scored(trained: pr.Trained) -> DataFrame:
    return trained.scored.select("influencer_id", "label", "probability", "prediction")


def fit_basic(rows: DataFrame) -> pr.Trained:
    return pr.fit_and_score(rows, pr.BASIC_FEATURES, pr.forest())


def fit_categorical(rows: DataFrame) -> pr.Trained:
    return pr.fit_and_score(rows, pr.BASIC_FEATURES, pr.forest(), categorical=True)


def fit_history(rows: DataFrame) -> pr.Trained:
    return pr.fit_and_score(history_population(rows), pr.HISTORY_FEATURES, pr.forest())


def predict_basic(
    spark: SparkSession, data_dir: str, cutoff=LABEL_DAY_CUTOFF, horizon_days: int = 1
) -> DataFrame:
    """Forest on interest and language counts; test-split probabilities."""
    return _scored(fit_basic(label_examples(spark, data_dir, cutoff, horizon_days)))


def predict_categorical(
    spark: SparkSession, data_dir: str, cutoff=LABEL_DAY_CUTOFF, horizon_days: int = 1
) -> DataFrame:
    """Forest on the counts plus the one-hot first interest; test-split probabilities."""
    return _scored(fit_categorical(label_examples(spark, data_dir, cutoff, horizon_days)))


def predict_history(
    spark: SparkSession, data_dir: str, cutoff=LABEL_DAY_CUTOFF, horizon_days: int = 1
) -> DataFrame:
    """Forest on profile counts, recency and post count; test-split probabilities."""
    return _scored(fit_history(examples(spark, data_dir, cutoff, horizon_days)))


def predict_logistic(
    spark: SparkSession, data_dir: str, cutoff=LABEL_DAY_CUTOFF, horizon_days: int = 1
) -> DataFrame:
    """Logistic regression on the history features; test-split probabilities."""
    rows = history_population(examples(spark, data_dir, cutoff, horizon_days))
    return _scored(pr.fit_and_score(rows, pr.HISTORY_FEATURES, pr.logistic()))


def predict_tree(
    spark: SparkSession, data_dir: str, cutoff=LABEL_DAY_CUTOFF, horizon_days: int = 1
) -> DataFrame:
    """A single depth-5 decision tree on the history features."""
    rows = history_population(examples(spark, data_dir, cutoff, horizon_days))
    return _scored(pr.fit_and_score(rows, pr.HISTORY_FEATURES, pr.decision_tree()))


def predict_extra_features(
    spark: SparkSession, data_dir: str, cutoff=LABEL_DAY_CUTOFF, horizon_days: int = 1
) -> DataFrame:
    """Forest on the history features plus age (null age given as -1)."""
    rows = history_population(examples(spark, data_dir, cutoff, horizon_days)).withColumn(
        "age_feature", F.coalesce(F.col("age"), F.lit(-1)).cast("double")
    )
    return _scored(pr.fit_and_score(rows, pr.HISTORY_FEATURES + ["age_feature"], pr.forest()))


def tune_history(
    rows: DataFrame, depths=pr.DEPTH_GRID, trees=pr.TREES_GRID
) -> tuple[PipelineModel, DataFrame]:
    return pr.grid_search(history_population(rows), pr.HISTORY_FEATURES, depths, trees)


def predict_tuned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    cutoff=LABEL_DAY_CUTOFF, horizon_days: int = 1, depths=pr.DEPTH_GRID, trees=pr.TREES_GRID,
) -> DataFrame:
    """Cross-validated forest on the history features; test-split probabilities.

    The per-grid-point scores and the refitted best model are saved below
    ``out_dir``.
    """
    rows = examples(spark, data_dir, cutoff, horizon_days)
    best, scores = tune_history(rows, depths, trees)
    out = out_dir or config.run_path(spark, "predict_tuned")
    write_table(scores, f"{out}/grid_search_scores")
    best.write().overwrite().save(f"{out}/best_model")
    test = history_population(rows).where(F.col("split") == "test")
    return pr.score(best, test).select("influencer_id", "label", "probability", "prediction")


def grid_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold validation AUC of every depth and tree-count pair."""
    _, scores = tune_history(examples(spark, data_dir))
    return scores


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the prior post count as a score of the next-day label."""
    rows = history_population(ft.training_examples(*_inputs(spark, data_dir)))
    return pr.auc_table(rows, "n_posts")


def forest_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tree of the history forest: nodes, depth and vote weight."""
    trained = fit_history(examples(spark, data_dir))
    rows = pr.forest_structure(trained.model.stages[-1])
    return spark.createDataFrame(rows, "tree int, num_nodes int, depth int, weight double")


def score_next_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores every influencer with history up to 2018-08-01 with the saved history forest.

    The forest is fitted at the 2018-07-31 cutoff, saved, loaded back and
    applied to features recomputed at the later cutoff; the scores are
    written as a table.
    """
    out = out_dir or config.run_path(spark, "score_next_day")
    trained = fit_history(examples(spark, data_dir))
    trained.model.write().overwrite().save(f"{out}/history_forest")
    model = PipelineModel.load(f"{out}/history_forest")
    influencers, history = _inputs(spark, data_dir)
    later = history_population(ft.training_examples(influencers, history, SCORING_CUTOFF, 1))
    scores = pr.score(model, later, keep=("influencer_id",))
    return write_table(scores, f"{out}/next_day_scores")


def next_day_activity_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None,
    depths=pr.DEPTH_GRID, trees=pr.TREES_GRID,
) -> DataFrame:
    """Trains the four forest models and reports their held-out AUC.

    Side outputs below ``out_dir``: the labelled feature table, each fitted
    model, the grid-search scores and the tuned forest's structure.
    """
    out = out_dir or config.run_path(spark, "next_day_activity_prediction")
    rows = examples(spark, data_dir)
    write_table(rows.select(*EXAMPLE_COLUMNS), f"{out}/training_examples")
    fits = (("basic", fit_basic), ("categorical", fit_categorical), ("history", fit_history))
    # the three forests are independent Spark jobs; submitting them together
    # lets the cluster schedule their tasks side by side
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        trained = dict(zip([n for n, _ in fits], pool.map(lambda f: f[1](rows), fits)))
    report = []
    for name, _ in fits:
        trained[name].model.write().overwrite().save(f"{out}/models/{name}")
        report.append((name, trained[name].n_train, trained[name].n_test, trained[name].test_auc))
    best, scores = tune_history(rows, depths, trees)
    best.write().overwrite().save(f"{out}/models/tuned")
    write_table(scores, f"{out}/grid_search_scores")
    structure = spark.createDataFrame(
        pr.forest_structure(best.stages[-1]), "tree int, num_nodes int, depth int, weight double"
    )
    write_table(structure, f"{out}/forest_structure")
    population = history_population(rows)
    test = population.where(F.col("split") == "test")
    tuned_auc = pr.auc(pr.score(best, test))
    n_train = population.where(F.col("split") == "train").count()
    report.append(("tuned", n_train, test.count(), tuned_auc))
    return spark.createDataFrame(report, "model string, n_train bigint, n_test bigint, test_auc double")


# Reference SQL (DuckDB, over views named after the input tables).

_EXAMPLES_CTE = """
WITH posts AS (
  SELECT DISTINCT post_id, influencer_id, post_date FROM posting_history
  WHERE post_date <= DATE '2018-08-01'
), agg AS (
  SELECT influencer_id,
         max(CASE WHEN post_date > DATE '2018-07-31' THEN 1 ELSE 0 END) AS label,
         max(post_date) FILTER (WHERE post_date <= DATE '2018-07-31') AS last_date,
         count(*) FILTER (WHERE post_date <= DATE '2018-07-31') AS n_posts
  FROM posts GROUP BY influencer_id
), ex AS (
  SELECT i.influencer_id,
         CAST(coalesce(a.label, 0) AS INTEGER) AS label,
         CAST(coalesce(len(i.interests), 0) AS INTEGER) AS num_interests,
         CAST(coalesce(len(i.languages), 0) AS INTEGER) AS num_languages,
         i.interests[1] AS first_interest,
         CAST(DATE '2018-07-31' - a.last_date AS INTEGER) AS days_since_last_post,
         CAST(coalesce(a.n_posts, 0) AS BIGINT) AS n_posts,
         CAST(('0x' || substr(md5('24:' || CAST(i.influencer_id AS VARCHAR)), 1, 8)) AS UBIGINT)
           AS bucket
  FROM influencers i LEFT JOIN agg a USING (influencer_id)
), examples AS (
  SELECT *, CASE WHEN bucket < 3006477107.2 THEN 'train' ELSE 'test' END AS split FROM ex
)
"""

NEXT_DAY_LABELS_SQL = _EXAMPLES_CTE + """
SELECT influencer_id, label FROM examples
"""

CLASS_BALANCE_SQL = _EXAMPLES_CTE + """
SELECT label, count(*) AS n_influencers FROM examples GROUP BY label
"""

PROFILE_FEATURES_SQL = _EXAMPLES_CTE + """
SELECT influencer_id, num_interests, num_languages, first_interest FROM examples
"""

HISTORY_FEATURES_SQL = _EXAMPLES_CTE + """
SELECT influencer_id, days_since_last_post, n_posts FROM examples WHERE n_posts > 0
"""

TRAIN_TEST_SPLIT_SQL = _EXAMPLES_CTE + """
SELECT influencer_id, CAST(bucket AS BIGINT) AS bucket, split FROM examples
"""

TRAINING_EXAMPLES_SQL = _EXAMPLES_CTE + """
SELECT influencer_id, label, num_interests, num_languages, first_interest,
       days_since_last_post, n_posts, split
FROM examples
"""

HISTORY_FEATURE_VECTORS_SQL = _EXAMPLES_CTE + """
SELECT influencer_id,
       [CAST(num_interests AS DOUBLE), CAST(num_languages AS DOUBLE),
        CAST(days_since_last_post AS DOUBLE), CAST(n_posts AS DOUBLE)] AS features,
       label, split
FROM examples WHERE n_posts > 0
"""

_INDEX_CTE = _EXAMPLES_CTE + """,
vals AS (
  SELECT first_interest, count(*) FILTER (WHERE split = 'train') AS train_count
  FROM examples GROUP BY first_interest
), cats AS (
  SELECT first_interest,
         CAST(row_number() OVER (ORDER BY train_count DESC, first_interest) - 1 AS INTEGER) AS idx
  FROM vals WHERE first_interest IS NOT NULL AND train_count > 0
), idx AS (
  SELECT v.first_interest, v.train_count,
         CAST(coalesce(c.idx, (SELECT count(*) FROM cats)) AS INTEGER) AS category_index
  FROM vals v LEFT JOIN cats c ON v.first_interest IS NOT DISTINCT FROM c.first_interest
)
"""

INTEREST_INDEX_SQL = _INDEX_CTE + """
SELECT first_interest, train_count, category_index FROM idx
"""

FIRST_INTEREST_ONE_HOT_SQL = _INDEX_CTE + """
SELECT e.influencer_id,
       [CASE WHEN j = x.category_index THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END
        FOR j IN range((SELECT count(*) FROM cats))] AS one_hot
FROM examples e JOIN idx x ON e.first_interest IS NOT DISTINCT FROM x.first_interest
"""

ROC_AUC_SQL = _EXAMPLES_CTE + """,
g AS (
  SELECT n_posts AS score, sum(label) AS pos, sum(1 - label) AS neg
  FROM examples WHERE n_posts > 0 GROUP BY n_posts
), c AS (
  SELECT pos, neg,
         coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS below
  FROM g
)
SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg
FROM c
"""


def backtest_next_day_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoffs=MONTH_ENDS,
    horizon_days: int = 1,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """How well the history forest would have predicted at each of several past dates.

    ``(cutoff, n_train, n_test, n_positive, test_auc)``. For a cutoff the forest is fitted on the
    examples of ``horizon_days`` before, whose labels were known by then, and scored on
    those at the cutoff. ``extra`` names numeric profile columns that are features too.
    """
    dates = sorted({ft.as_date(c) for c in cutoffs})
    horizon = dt.timedelta(days=horizon_days)
    rows = config.checkpoint(
        ft.dated_examples(*_inputs(spark, data_dir), {d for c in dates for d in (c, c - horizon)}, horizon_days, extra)
    )

    def test(cutoff: dt.date) -> tuple:
        return (cutoff, *pr.backtest(rows, cutoff - horizon, cutoff, [*pr.HISTORY_FEATURES, *extra]))

    # The fits are independent of each other.
    with ThreadPoolExecutor(max_workers=4) as pool:
        found = list(pool.map(test, dates))
    return spark.createDataFrame(
        found, "cutoff date, n_train bigint, n_test bigint, n_positive bigint, test_auc double"
    )


def campaign_shortlist(
    spark: SparkSession,
    data_dir: str,
    cutoff=SCORING_CUTOFF,
    horizon_days: int = 1,
    n: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Whom to ask for a campaign: by interest and language, who is likeliest to post within the horizon.

    The forest is that of :func:`backtest_next_day_prediction` at ``cutoff``. The probability of every influencer
    with a post by then is saved as a table. Without any influencer to learn from, the list is empty.
    """
    out = out_dir or config.run_path(spark, "campaign_shortlist")
    influencers, history = _inputs(spark, data_dir)
    cutoff = ft.as_date(cutoff)
    fitted_at = cutoff - dt.timedelta(days=horizon_days)
    # Later posts would only be labels at the cutoff, which nothing reads.
    known = history.where(F.col("post_date") <= F.lit(cutoff))
    rows = config.checkpoint(ft.dated_examples(influencers, known, (fitted_at, cutoff), horizon_days))
    if rows.where(F.col("date") == F.lit(fitted_at)).isEmpty():
        scores = spark.createDataFrame([], "influencer_id bigint, probability double")
    else:
        model = pr.fit_at(rows, fitted_at, pr.HISTORY_FEATURES)
        scores = pr.score(model, rows.where(F.col("date") == F.lit(cutoff)), keep=("influencer_id",))
    scores = write_table(scores.select("influencer_id", "probability"), f"{out}/probabilities")
    return pr.shortlist(scores, clean_profiles(influencers), n)
