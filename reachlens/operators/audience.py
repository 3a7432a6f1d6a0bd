"""Audience questions over influencer profiles and their posting history.

A post is a distinct ``post_id``: rows that share one are repeated deliveries
of the same post. ``n_posts`` of an influencer counts its posts over the whole
history, and only influencers present in the profile table take part.

Skew: one account may hold a large share of the history and one interest a
large share of the profile rows. Every count below is a two-level aggregation
(distinct keys first, then partial counts merged per key), so a hot key never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.arrays import ordered_pairs


def _no_negative_zero(c: Column) -> Column:
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def post_counts(history: DataFrame) -> DataFrame:
    """``(influencer_id, n_posts)``: distinct posts per influencer over all rows.

    Spark plans the distinct count as a shuffle on (influencer_id, post_id)
    followed by a partial count per influencer, so a very active account is
    spread over many tasks.
    """
    return history.groupBy("influencer_id").agg(
        F.countDistinct("post_id").cast("bigint").alias("n_posts")
    )


def with_post_counts(influencers: DataFrame, history: DataFrame, keep_inactive: bool = False) -> DataFrame:
    """Profile columns plus ``n_posts``; influencers without posts are dropped, or kept with 0."""
    if not keep_inactive:
        return influencers.join(post_counts(history), "influencer_id", "inner")
    joined = influencers.join(post_counts(history), "influencer_id", "left")
    return joined.withColumn("n_posts", F.coalesce("n_posts", F.lit(0).cast("bigint")))


def element_rows(df: DataFrame, array_col: str, name: str, *keep: str) -> DataFrame:
    """One row per array element, repeats and null elements kept.

    Null and empty arrays give no rows.
    """
    return df.select(*keep, F.explode(array_col).alias(name))


def element_positions(df: DataFrame, key: str, array_col: str, name: str) -> DataFrame:
    """``(key, position, name)``: each element with its 0-based position."""
    return df.select(
        key, F.posexplode(array_col).alias("position", name)
    ).select(key, F.col("position").cast("int"), name)


def distinct_element_count(df: DataFrame, array_col: str, out: str) -> DataFrame:
    """Number of distinct element values over all arrays; null counts as one value."""
    values = element_rows(df, array_col, "value").distinct()
    return values.agg(F.count(F.lit(1)).cast("bigint").alias(out))


def element_frequency(df: DataFrame, array_col: str, name: str) -> DataFrame:
    """``(name, frequency)``, most frequent first, ties by value, null last."""
    rows = element_rows(df, array_col, name)
    return (
        rows.groupBy(name)
        .agg(F.count(F.lit(1)).cast("bigint").alias("frequency"))
        .orderBy(F.col("frequency").desc(), F.col(name).asc_nulls_last())
    )


def tagged(df: DataFrame, required: dict[str, str]) -> DataFrame:
    """Rows whose array columns each contain the given value exactly."""
    cond = F.lit(True)
    for col_name, value in required.items():
        cond = cond & F.coalesce(F.array_contains(col_name, value), F.lit(False))
    return df.where(cond)


def activity_cohort(
    influencers: DataFrame,
    history: DataFrame,
    required: dict[str, str],
    active: tuple,
    inactive: tuple,
) -> DataFrame:
    """Influencers with the required tags, active in one period and not another.

    The history is reduced once to two flags per influencer (both periods are
    pushed into the scan as one date filter), then joined with the tagged
    profiles on their unique key; nothing is joined at post grain.
    """
    a_start, a_end = (F.lit(d) for d in active)
    i_start, i_end = (F.lit(d) for d in inactive)
    in_active = F.col("post_date").between(a_start, a_end)
    in_inactive = F.col("post_date").between(i_start, i_end)
    flags = (
        history.where(in_active | in_inactive)
        .groupBy("influencer_id")
        .agg(
            F.max(in_active.cast("int")).alias("was_active"),
            F.max(in_inactive.cast("int")).alias("was_inactive"),
        )
        .where((F.col("was_active") == 1) & (F.col("was_inactive") == 0))
    )
    cohort = tagged(influencers, required).select("influencer_id")
    return flags.join(cohort, "influencer_id", "inner").select("influencer_id")


def influencer_activity(history: DataFrame, active: tuple, inactive: tuple) -> DataFrame:
    """``(influencer_id, n_posts, was_active, was_inactive)`` from one pass over the history.

    Posts are deduplicated by ``post_id`` (spreading the busiest account over
    the shuffle), then counted per influencer together with the two period
    flags, so the post counts and the cohort share one scan.
    """
    a_start, a_end = (F.lit(d) for d in active)
    i_start, i_end = (F.lit(d) for d in inactive)
    posts = history.select("post_id", "influencer_id", "post_date").dropDuplicates(["post_id"])
    return posts.groupBy("influencer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_posts"),
        F.max(F.col("post_date").between(a_start, a_end).cast("int")).alias("was_active"),
        F.max(F.col("post_date").between(i_start, i_end).cast("int")).alias("was_inactive"),
    )


def cohort_from_activity(
    influencers: DataFrame, activity: DataFrame, required: dict[str, str]
) -> DataFrame:
    """Tagged influencers active in the first period and not in the second."""
    flagged = activity.where(
        (F.col("was_active") == 1) & (F.coalesce(F.col("was_inactive"), F.lit(0)) == 0)
    )
    cohort = tagged(influencers, required).select("influencer_id")
    return flagged.join(cohort, "influencer_id", "inner").select("influencer_id")


def cohort_count(cohort: DataFrame) -> DataFrame:
    return cohort.agg(F.countDistinct("influencer_id").cast("bigint").alias("n_influencers"))


def top_k_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, influencer_id, n_posts)``: the k rows with the largest ``n_posts``.

    Sort plus limit is planned as a top-k per partition, so only k rows per
    task reach the final merge; ranks are numbered on those k rows. Ties go
    to the smaller influencer_id.
    """
    top = counts.select("influencer_id", "n_posts").orderBy(
        F.col("n_posts").desc(), F.col("influencer_id").asc()
    ).limit(k)
    order = Window.orderBy(F.col("n_posts").desc(), F.col("influencer_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "influencer_id", "n_posts"
    )


def top_by_posts(influencers: DataFrame, history: DataFrame, k: int = 10) -> DataFrame:
    """The k most active influencers of the profile table.

    The profile keys are unique, so an inner join keeps exactly the profiled
    influencers; unlike a semi join it is not pushed below the aggregation,
    and the raw history keeps its partial counts before any shuffle by key.
    """
    counts = post_counts(history).join(
        influencers.select("influencer_id"), "influencer_id", "inner"
    )
    return top_k_counts(counts, k)


def value_pair_counts(rows: DataFrame, tag: str, value: str = "n_posts") -> DataFrame:
    """``(tag, value, count)``: rows per pair, with map-side partial counts."""
    return rows.groupBy(tag, value).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def value_probabilities(pairs: DataFrame, tag: str) -> DataFrame:
    """Adds ``probability``: each pair's count over its tag's total.

    The window runs over pre-aggregated pairs, so a tag's partition holds one
    row per distinct value, however many influencers share the tag.
    """
    total = F.sum("count").over(Window.partitionBy(tag))
    return pairs.withColumn("probability", F.col("count") / total)


def entropy_by_tag(pairs: DataFrame, tag: str) -> DataFrame:
    """``(tag, entropy)`` with entropy = -sum p ln p over the tag's value shares."""
    probs = value_probabilities(pairs, tag)
    term = -F.col("probability") * F.log(F.col("probability"))
    return (
        probs.groupBy(tag)
        .agg(F.sum(term).alias("entropy"))
        .select(tag, _no_negative_zero(F.col("entropy")).alias("entropy"))
    )


def tag_entropy(profiles_with_counts: DataFrame, array_col: str, tag: str) -> DataFrame:
    """Entropy of the post-count distribution per tag, lowest first."""
    rows = element_rows(profiles_with_counts, array_col, tag, "n_posts")
    return entropy_by_tag(value_pair_counts(rows, tag), tag).orderBy(
        F.col("entropy").asc(), F.col(tag).asc_nulls_last()
    )


def rows_with_entropy(profiles_with_counts: DataFrame, array_col: str, tag: str) -> DataFrame:
    """Every (influencer, tag) element row with its n_posts and its tag's entropy.

    The entropy table has one row per tag; the join is on the tag, so it is
    broadcast when small, and Spark's skew-join handling splits a hot tag
    otherwise.
    """
    rows = element_rows(profiles_with_counts, array_col, tag, "influencer_id", "n_posts")
    ent = entropy_by_tag(value_pair_counts(rows, tag), tag).withColumnRenamed(tag, "_tag")
    return rows.join(ent, rows[tag].eqNullSafe(ent["_tag"]), "inner").select(
        "influencer_id", tag, "n_posts", "entropy"
    )


def tag_value_histogram(
    profiles_with_counts: DataFrame, array_col: str, value: str
) -> DataFrame:
    """``(n_posts, count)`` over the element rows equal to ``value``.

    Profiles not listing the value are dropped before their arrays are
    exploded.
    """
    listing = profiles_with_counts.where(F.array_contains(array_col, value))
    rows = element_rows(listing, array_col, "tag", "n_posts").where(F.col("tag") == value)
    return (
        rows.groupBy("n_posts")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .orderBy("n_posts")
    )


def values_by_tag(pairs: DataFrame, tag: str) -> DataFrame:
    """``(tag, values)``: the sorted list of every row's value, repeats kept.

    Only (value, count) pairs are gathered per tag, which is bounded by the
    number of distinct values; the repeated list is expanded from them.
    """
    gathered = pairs.groupBy(tag).agg(
        F.array_sort(F.collect_list(F.struct("n_posts", "count"))).alias("runs")
    )
    expanded = F.flatten(
        F.transform("runs", lambda r: F.array_repeat(r["n_posts"], r["count"].cast("int")))
    )
    return gathered.select(tag, expanded.alias("values"))


def value_quantiles(pairs: DataFrame, tag: str, qs=(0.5, 0.9)) -> DataFrame:
    """``(tag, n_rows, p50, p90)`` from the (value, count) pairs, exactly.

    The value at sorted position ceil(q * n_rows) is found from running counts
    over the pre-aggregated pairs, so no group's raw rows are ever sorted.
    """
    by_value = Window.partitionBy(tag).orderBy("n_posts")
    cum = pairs.select(
        tag,
        "n_posts",
        F.sum("count").over(by_value.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("count").over(Window.partitionBy(tag)).alias("n_rows"),
    )
    aggs = [F.first("n_rows").cast("bigint").alias("n_rows")]
    for q in qs:
        target = F.ceil(F.lit(q) * F.col("n_rows"))
        aggs.append(
            F.min(F.when(F.col("cum") >= target, F.col("n_posts"))).alias(f"p{round(q * 100)}")
        )
    return cum.groupBy(tag).agg(*aggs)


def cooccurrence(df: DataFrame, array_col: str) -> DataFrame:
    """``(interest_a, interest_b, n_influencers)`` over distinct values per row."""
    pairs = df.select(F.explode(ordered_pairs(array_col)).alias("p"))
    return pairs.groupBy(
        F.col("p.a").alias("interest_a"), F.col("p.b").alias("interest_b")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n_influencers"))


def top_tags_per_group(
    df: DataFrame, group_col: str, group: str, tag_col: str, tag: str, k: int = 3
) -> DataFrame:
    """``(group, rank, tag, n_influencers)``: each group's k most declared tags.

    Per (group, tag) influencer counts come from distinct (influencer, group,
    tag) triples; ranking uses ``row_number() <= k``, which Spark plans with a
    per-task limit before the shuffle, so a popular group sends at most k rows
    per task. Ties go to the smaller tag; null groups and tags are left out.
    """
    rows = (
        df.select("influencer_id", F.explode(group_col).alias(group), tag_col)
        .select("influencer_id", group, F.explode(tag_col).alias(tag))
        .where(F.col(group).isNotNull() & F.col(tag).isNotNull())
        .distinct()
    )
    counts = rows.groupBy(group, tag).agg(F.count(F.lit(1)).cast("bigint").alias("n_influencers"))
    order = Window.partitionBy(group).orderBy(F.col("n_influencers").desc(), F.col(tag).asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", tag, "n_influencers")


def monthly_posts_by_tag(
    influencers: DataFrame, history: DataFrame, array_col: str, tag: str
) -> DataFrame:
    """``(month, tag, n_posts, n_influencers)``: posts per calendar month and declared tag.

    The history is first reduced to distinct posts per (influencer, month)
    (partial counts, so the busiest account adds one row per month), and only
    those rows meet the profiles' distinct tags; a post counts once for each
    distinct tag its author declares. Null tags and null dates are left out.
    """
    per_month = (
        history.where(F.col("post_date").isNotNull())
        .groupBy("influencer_id", F.trunc("post_date", "month").alias("month"))
        .agg(F.countDistinct("post_id").alias("c"))
    )
    tags = influencers.select(
        "influencer_id", F.explode(F.array_distinct(array_col)).alias(tag)
    ).where(F.col(tag).isNotNull())
    return (
        per_month.join(tags, "influencer_id")
        .groupBy("month", tag)
        .agg(
            F.sum("c").cast("bigint").alias("n_posts"),
            F.count(F.lit(1)).cast("bigint").alias("n_influencers"),
        )
        .orderBy("month", tag)
    )


# Reference SQL (DuckDB, over views named after the input tables) stating what
# the queries above return.

PROFILE_COUNTS_CTE = """
WITH counts AS (
  SELECT influencer_id, count(DISTINCT post_id) AS n_posts
  FROM posting_history GROUP BY influencer_id
), prof AS (
  SELECT i.*, c.n_posts FROM influencers i JOIN counts c USING (influencer_id)
)
"""

INTEREST_PAIRS_CTE = PROFILE_COUNTS_CTE + """,
rows AS (SELECT influencer_id, unnest(interests) AS interest, n_posts FROM prof),
pairs AS (SELECT interest, n_posts, count(*) AS count FROM rows GROUP BY interest, n_posts),
probs AS (
  SELECT interest, n_posts, count,
         count / sum(count) OVER (PARTITION BY interest) AS probability
  FROM pairs
),
ent AS (
  SELECT interest, -sum(probability * ln(probability)) AS e FROM probs GROUP BY interest
)
"""

DISTINCT_LANGUAGE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_languages
FROM (SELECT DISTINCT unnest(languages) AS v FROM influencers)
"""

INTEREST_FREQUENCY_SQL = """
SELECT interest, count(*) AS frequency
FROM (SELECT unnest(interests) AS interest FROM influencers)
GROUP BY interest
"""

JULY_NOT_JUNE_COHORT_SQL = """
SELECT CAST(count(DISTINCT i.influencer_id) AS BIGINT) AS n_influencers
FROM influencers i
WHERE list_contains(i.interests, 'Technology') AND list_contains(i.languages, 'en')
  AND EXISTS (SELECT 1 FROM posting_history h WHERE h.influencer_id = i.influencer_id
              AND h.post_date BETWEEN DATE '2018-07-01' AND DATE '2018-07-31')
  AND NOT EXISTS (SELECT 1 FROM posting_history h WHERE h.influencer_id = i.influencer_id
              AND h.post_date BETWEEN DATE '2018-06-01' AND DATE '2018-06-30')
"""

INFLUENCER_POST_COUNTS_SQL = PROFILE_COUNTS_CTE + """
SELECT influencer_id, handle, interests, languages, age, n_posts FROM prof
"""

TOP_INFLUENCERS_SQL = PROFILE_COUNTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, influencer_id) AS INTEGER) AS rank,
       influencer_id, n_posts
FROM prof ORDER BY n_posts DESC, influencer_id LIMIT 10
"""

N_POSTS_VALUE_PROBABILITIES_SQL = INTEREST_PAIRS_CTE + """
SELECT interest, n_posts, count, probability FROM probs
"""

INTEREST_ENTROPY_SQL = INTEREST_PAIRS_CTE + """
SELECT interest, CASE WHEN e = 0 THEN 0.0 ELSE e END AS entropy FROM ent
"""

LANGUAGE_ENTROPY_SQL = PROFILE_COUNTS_CTE + """,
rows AS (SELECT unnest(languages) AS language, n_posts FROM prof),
pairs AS (SELECT language, n_posts, count(*) AS count FROM rows GROUP BY language, n_posts),
probs AS (
  SELECT language, count / sum(count) OVER (PARTITION BY language) AS p FROM pairs
),
ent AS (SELECT language, -sum(p * ln(p)) AS e FROM probs GROUP BY language)
SELECT language, CASE WHEN e = 0 THEN 0.0 ELSE e END AS entropy FROM ent
"""

INTEREST_N_POSTS_HISTOGRAM_SQL = PROFILE_COUNTS_CTE + """,
rows AS (SELECT unnest(interests) AS interest, n_posts FROM prof)
SELECT n_posts, count(*) AS count FROM rows WHERE interest = 'Technology' GROUP BY n_posts
"""

INFLUENCER_ROWS_WITH_ENTROPY_SQL = INTEREST_PAIRS_CTE + """
SELECT r.influencer_id, r.interest, r.n_posts,
       CASE WHEN e.e = 0 THEN 0.0 ELSE e.e END AS entropy
FROM rows r JOIN ent e ON r.interest IS NOT DISTINCT FROM e.interest
"""

N_POSTS_VALUES_BY_INTEREST_SQL = PROFILE_COUNTS_CTE + """,
rows AS (SELECT unnest(interests) AS interest, n_posts FROM prof)
SELECT interest, list(n_posts ORDER BY n_posts) AS "values" FROM rows GROUP BY interest
"""

INTEREST_COOCCURRENCE_SQL = """
WITH d AS (
  SELECT DISTINCT influencer_id, unnest(interests) AS v FROM influencers
), e AS (SELECT * FROM d WHERE v IS NOT NULL)
SELECT a.v AS interest_a, b.v AS interest_b, count(*) AS n_influencers
FROM e a JOIN e b ON a.influencer_id = b.influencer_id AND a.v < b.v
GROUP BY a.v, b.v
"""

INTEREST_N_POSTS_PAIR_COUNTS_SQL = INTEREST_PAIRS_CTE + """
SELECT interest, n_posts, count FROM pairs
"""

INFLUENCER_INTEREST_PAIRS_SQL = """
SELECT influencer_id, CAST(pos - 1 AS INTEGER) AS position, interests[pos] AS interest
FROM (SELECT influencer_id, interests,
             unnest(generate_series(1, len(interests))) AS pos
      FROM influencers WHERE len(interests) > 0)
"""

INFLUENCERS_WITH_TAGS_SQL = """
SELECT * FROM influencers
WHERE list_contains(interests, 'Technology') AND list_contains(languages, 'en')
"""

PREVIEW_INFLUENCERS_SQL = """
SELECT * FROM influencers ORDER BY influencer_id LIMIT 20
"""

APPROX_N_POSTS_QUANTILES_SQL = INTEREST_PAIRS_CTE + """,
cum AS (
  SELECT interest, n_posts,
         sum(count) OVER (PARTITION BY interest ORDER BY n_posts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(count) OVER (PARTITION BY interest) AS n
  FROM pairs
)
SELECT interest, CAST(max(n) AS BIGINT) AS n_rows,
       min(n_posts) FILTER (WHERE cum >= ceil(0.5 * n)) AS p50,
       min(n_posts) FILTER (WHERE cum >= ceil(0.9 * n)) AS p90
FROM cum GROUP BY interest
"""

TOP_INTERESTS_PER_LANGUAGE_SQL = """
WITH d AS (
  SELECT DISTINCT influencer_id, l, t FROM (
    SELECT influencer_id, unnest(languages) AS l, interests FROM influencers
  ) x, unnest(x.interests) AS u(t)
  WHERE l IS NOT NULL AND t IS NOT NULL
), c AS (SELECT l AS language, t AS interest, count(*) AS n_influencers FROM d GROUP BY 1, 2),
r AS (
  SELECT language,
         CAST(row_number() OVER (PARTITION BY language ORDER BY n_influencers DESC, interest)
              AS INTEGER) AS rank,
         interest, n_influencers
  FROM c
)
SELECT * FROM r WHERE rank <= 3
"""

MONTHLY_POSTS_BY_INTEREST_SQL = """
WITH pm AS (
  SELECT influencer_id, CAST(date_trunc('month', post_date) AS DATE) AS month,
         count(DISTINCT post_id) AS c
  FROM posting_history WHERE post_date IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT DISTINCT influencer_id, unnest(interests) AS interest FROM influencers
)
SELECT pm.month, t.interest, sum(pm.c)::BIGINT AS n_posts, count(*) AS n_influencers
FROM pm JOIN t USING (influencer_id)
WHERE t.interest IS NOT NULL
GROUP BY 1, 2
"""
