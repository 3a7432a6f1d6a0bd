"""One spelling for each interest and language of the influencer profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interest_pieces(value: Column) -> Column:
    """A compound interest such as ``Art & Music`` is several."""
    return F.split(value, " & ")


def language_pieces(value: Column) -> Column:
    """A regional code such as ``en-GB`` is its language."""
    return F.array(F.substring_index(value, "-", 1))


def _pieces(profiles: DataFrame, column: str, cut) -> DataFrame:
    """``(influencer_id, position, piece)``: the column's values, cut and trimmed, without empty ones."""
    cut_all = F.flatten(F.transform(F.filter(column, lambda v: v.isNotNull()), cut))
    rows = profiles.select("influencer_id", F.posexplode(cut_all).alias("position", "piece"))
    return rows.withColumn("piece", F.trim("piece")).where("piece != ''")


def usual_spellings(pieces: DataFrame) -> DataFrame:
    """``(value, spelling)``: the most frequent spelling of each value, of equal ones the first in code-point order."""
    counts = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    usual = Window.partitionBy("value").orderBy(F.col("n").desc(), F.col("piece").asc())
    ranked = counts.withColumn("value", F.lower("piece")).withColumn("rank", F.row_number().over(usual))
    return ranked.where("rank = 1").select("value", F.col("piece").alias("spelling"))


def _spelled(profiles: DataFrame, column: str, cut) -> DataFrame:
    """``(influencer_id, column)`` with the usual spellings, each value at its first place."""
    pieces = _pieces(profiles, column, cut)
    named = pieces.withColumn("value", F.lower("piece")).join(usual_spellings(pieces), "value")
    placed = F.array_sort(F.collect_list(F.struct("position", "spelling")))
    return named.groupBy("influencer_id").agg(F.array_distinct(placed["spelling"]).alias(column))


def clean_profiles(influencers: DataFrame) -> DataFrame:
    """The profiles with ``interests`` and ``languages`` as lists of distinct values, each spelled in one way.

    Values that differ only in case or surrounding spaces are one, spelled as it mostly is over all
    influencers. Compound interests are taken apart and languages lose their region. The order stays, null and
    empty values go. A null array stays null; one with nothing left is empty. Cleaning again changes nothing.
    """
    clean = influencers.select("influencer_id", "handle", "age", "interests", "languages")
    for column, cut in (("interests", interest_pieces), ("languages", language_pieces)):
        spelled = _spelled(influencers, column, cut).withColumnRenamed(column, "spelled")
        kept = F.coalesce("spelled", F.array().cast("array<string>"))
        clean = clean.join(spelled, "influencer_id", "left")
        clean = clean.withColumn(column, F.when(F.col(column).isNotNull(), kept)).drop("spelled")
    return clean.select("influencer_id", "handle", "interests", "languages", "age")


# Reference SQL (DuckDB, over a view named after the input table).
CLEAN_PROFILES_SQL = """
WITH cut AS (
  SELECT influencer_id, 'interests' AS part, pos, sub, trim(piece) AS piece FROM (
    SELECT influencer_id, pos, unnest(string_split(v, ' & ')) AS piece,
           generate_subscripts(string_split(v, ' & '), 1) AS sub
    FROM (SELECT influencer_id, unnest(interests) AS v, generate_subscripts(interests, 1) AS pos FROM influencers)
    WHERE v IS NOT NULL)
  UNION ALL
  SELECT influencer_id, 'languages', pos, 1, trim(split_part(v, '-', 1))
  FROM (SELECT influencer_id, unnest(languages) AS v, generate_subscripts(languages, 1) AS pos FROM influencers)
  WHERE v IS NOT NULL
), usual AS (
  SELECT part, lower(piece) AS value, first(piece ORDER BY n DESC, piece) AS spelling
  FROM (SELECT part, piece, count(*) AS n FROM cut WHERE piece != '' GROUP BY part, piece)
  GROUP BY part, lower(piece)
), firsts AS (
  SELECT influencer_id, part, spelling, min((pos, sub)) AS place
  FROM cut JOIN usual USING (part) WHERE lower(piece) = value GROUP BY influencer_id, part, spelling
), lists AS (
  SELECT influencer_id, part, list(spelling ORDER BY place) AS found FROM firsts GROUP BY influencer_id, part
)
SELECT i.influencer_id, i.handle,
       CASE WHEN i.interests IS NOT NULL THEN coalesce(a.found, []) END AS interests,
       CASE WHEN i.languages IS NOT NULL THEN coalesce(b.found, []) END AS languages, i.age
FROM influencers i
LEFT JOIN lists a ON a.influencer_id = i.influencer_id AND a.part = 'interests'
LEFT JOIN lists b ON b.influencer_id = i.influencer_id AND b.part = 'languages'
"""
