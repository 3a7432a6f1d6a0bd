"""Classifiers for next-day activity: pipelines, held-out scoring, AUC and tuning.

Models are Spark ML pipelines (vector assembly, optional string indexing and
one-hot encoding, then the classifier). Training tables are checkpointed
before fitting, because forests and cross-validation read them many times.
Only fitted parameters and metrics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.operators.features import FOLD_SEED, hash_bucket

BASIC_FEATURES = ["num_interests", "num_languages"]
HISTORY_FEATURES = ["num_interests", "num_languages", "days_since_last_post", "n_posts"]
FOREST_SEED = 42
DEPTH_GRID = (3, 5, 8)
TREES_GRID = (50, 100, 150)


def forest(seed: int = FOREST_SEED, num_trees: int = 20, max_depth: int = 5) -> RandomForestClassifier:
    """Random forest of ``num_trees`` Gini trees, depth at most ``max_depth``, 32 bins."""
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
        impurity="gini", maxBins=32, seed=seed,
    )


def decision_tree(max_depth: int = 5) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="features", labelCol="label", maxDepth=max_depth, impurity="gini", maxBins=32
    )


def logistic(max_iter: int = 100) -> LogisticRegression:
    """Unregularised logistic regression with intercept on standardised features."""
    return LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
        standardization=True, fitIntercept=True, maxIter=max_iter,
    )


def classifier_pipeline(inputs: list[str], estimator, categorical: bool = False) -> Pipeline:
    """Assembler (plus first-interest indexer and one-hot encoder) then ``estimator``.

    The indexer numbers train categories by falling frequency, ties by value,
    and sends null or unseen values to one extra index that the encoder turns
    into the all-zero vector.
    """
    stages = []
    cols = list(inputs)
    if categorical:
        stages += [
            StringIndexer(
                inputCol="first_interest", outputCol="first_interest_index",
                handleInvalid="keep", stringOrderType="frequencyDesc",
            ),
            OneHotEncoder(
                inputCol="first_interest_index", outputCol="first_interest_vec",
                dropLast=True, handleInvalid="error",
            ),
        ]
        cols.append("first_interest_vec")
    stages += [VectorAssembler(inputCols=cols, outputCol="features"), estimator]
    return Pipeline(stages=stages)


def positive_probability(col: str = "probability"):
    return vector_to_array(col)[1]


def score(model: PipelineModel, rows: DataFrame, keep=("influencer_id", "label")) -> DataFrame:
    """``(*keep, probability, prediction)``: probability of label 1 and its 0.5 cut."""
    out = model.transform(rows)
    p1 = positive_probability().alias("probability")
    return out.select(*keep, p1).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def evaluator(score_col: str = "probability") -> BinaryClassificationEvaluator:
    """Exact area under the ROC curve (no binning), ties counted half."""
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="label", metricName="areaUnderROC", numBins=0
    )


def auc(scored: DataFrame, score_col: str = "probability", label: str = "label") -> float | None:
    """AUC of ``score_col`` against ``label``; None when only one class is present.

    The two needed columns are persisted for the class count and the
    evaluator's passes, so the lineage behind the scores runs once.
    """
    rows = scored.select(
        F.col(score_col).cast("double").alias("score"), F.col(label).cast("double").alias("label")
    ).persist()
    try:
        counts = rows.agg(
            F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("pos"),
            F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("neg"),
        ).first()
        if not counts["pos"] or not counts["neg"]:
            return None
        return float(evaluator("score").evaluate(rows))
    finally:
        rows.unpersist()


def auc_table(scored: DataFrame, score_col: str, label: str = "label") -> DataFrame:
    """One row ``(auc, n_pos, n_neg)``."""
    spark = scored.sparkSession
    rows = scored.select(score_col, label).persist()
    try:
        counts = rows.agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("n_pos"),
            F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("bigint").alias("n_neg"),
        ).first()
        value = auc(rows, score_col, label)
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(value, int(counts["n_pos"] or 0), int(counts["n_neg"] or 0))],
        "auc double, n_pos bigint, n_neg bigint",
    )


@dataclass
class Trained:
    """A fitted pipeline with its test scores; row counts and AUC are computed when asked for."""

    model: PipelineModel
    train: DataFrame
    scored: DataFrame

    @cached_property
    def n_train(self) -> int:
        return self.train.count()

    @cached_property
    def n_test(self) -> int:
        return self.scored.count()

    @cached_property
    def test_auc(self) -> float | None:
        return auc(self.scored)


def with_both_classes(examples: DataFrame) -> DataFrame:
    """Declares labels 0 and 1, so a model has two classes even if its rows show only one."""
    values = {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}}
    return examples.withColumn("label", F.col("label").alias("label", metadata=values))


def fit_and_score(
    examples: DataFrame, inputs: list[str], estimator, categorical: bool = False
) -> Trained:
    """Fits on the train split, scores the test split."""
    train = with_both_classes(examples.where(F.col("split") == "train"))
    test = examples.where(F.col("split") == "test")
    model = classifier_pipeline(inputs, estimator, categorical).fit(train)
    return Trained(model, train, score(model, test))


def fit_at(examples: DataFrame, date, inputs: list[str]) -> PipelineModel:
    """The forest fitted on the examples of one ``date``.

    Trees sample by partition and row, so the rows are laid out by key alone: examples of other
    dates in the table change nothing.
    """
    n = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    train = with_both_classes(examples.where(F.col("date") == F.lit(date)))
    train = train.repartition(n, "influencer_id").sortWithinPartitions("influencer_id")
    return classifier_pipeline(inputs, forest()).fit(train)


def backtest(examples: DataFrame, fitted_at, scored_at, inputs: list[str]) -> tuple:
    """``(n_train, n_test, n_positive, test_auc)`` of a forest fitted at one date and scored at a later one.

    The AUC is null without training examples or if the tested ones have one label, and 0.5 if the training
    examples have one.
    """
    train = examples.where(F.col("date") == F.lit(fitted_at)).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("labels")
    ).first()
    test = examples.where(F.col("date") == F.lit(scored_at))
    n, positive = test.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not train.n or positive in (0, n):
        value = None
    elif train.labels == 1:
        value = 0.5
    else:
        value = auc(score(fit_at(examples, fitted_at, inputs), test))
    return train.n, n, positive, value


def shortlist(scores: DataFrame, profiles: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` likeliest influencers of every pair of an interest and a language.

    ``(interest, language, rank, influencer_id, handle, probability, n_candidates)``; ties go to the smaller id.
    An influencer with a probability in ``scores`` is a candidate for each pair of its distinct interests and
    languages in ``profiles``; ``n_candidates`` counts all of a pair's.
    """
    people = scores.select("influencer_id", "probability").join(profiles, "influencer_id")
    candidates = people.select(
        "influencer_id", "handle", "probability", "languages", F.explode("interests").alias("interest")
    ).select("interest", F.explode("languages").alias("language"), "influencer_id", "handle", "probability")
    pair = ["interest", "language"]
    sizes = candidates.groupBy(*pair).agg(F.count(F.lit(1)).alias("n_candidates"))
    # Counted apart, because Spark cuts a pair's rows to n before the shuffle only if the rank is all it needs.
    order = Window.partitionBy(*pair).orderBy(F.col("probability").desc(), F.col("influencer_id").asc())
    best = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return best.join(sizes, pair).select(*pair, "rank", "influencer_id", "handle", "probability", "n_candidates")


def with_folds(train: DataFrame, folds: int = 3, seed: int = FOLD_SEED) -> DataFrame:
    """Adds ``fold`` = md5 bucket of the key (own seed) modulo ``folds``."""
    return train.withColumn("fold", F.pmod(hash_bucket("influencer_id", seed), F.lit(folds)).cast("int"))


def grid_search(
    examples: DataFrame,
    inputs: list[str] = HISTORY_FEATURES,
    depths=DEPTH_GRID,
    trees=TREES_GRID,
    folds: int = 3,
    seed: int = FOREST_SEED,
    parallelism: int | None = None,
) -> tuple[PipelineModel, DataFrame]:
    """Cross-validates every (depth, trees) point and refits the best on all train rows.

    Returns the refitted pipeline and ``(max_depth, num_trees, mean_auc,
    is_best)``. Grid points are tried in order of depth, then trees, and the
    first best mean AUC wins, so ties go to the smaller depth, then fewer trees.
    Up to ``parallelism`` grid points (default: all of them, at most 8) are
    fitted at once; each fit is itself distributed.
    """
    spark = examples.sparkSession
    train = with_both_classes(with_folds(examples.where(F.col("split") == "train"), folds))
    rf = forest(seed)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(inputs), outputCol="features"), rf])
    points = [(d, t) for d in depths for t in trees]
    maps = [{rf.maxDepth: d, rf.numTrees: t} for d, t in points]
    cv = CrossValidator(
        estimator=pipe, estimatorParamMaps=maps, evaluator=evaluator(), foldCol="fold",
        numFolds=folds, parallelism=parallelism or min(len(maps), 8), seed=seed,
    )
    fitted = cv.fit(train)
    metrics = list(fitted.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    scores = spark.createDataFrame(
        [(int(d), int(t), float(m), i == best) for i, ((d, t), m) in enumerate(zip(points, metrics))],
        "max_depth int, num_trees int, mean_auc double, is_best boolean",
    )
    return fitted.bestModel, scores


def forest_structure(model: RandomForestClassificationModel) -> list[tuple[int, int, int, float]]:
    """``(tree, num_nodes, depth, weight)`` of every tree, in the model's order."""
    return [
        (i, int(t.numNodes), int(t.depth), float(w))
        for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]
