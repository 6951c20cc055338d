"""Year-over-year reports per business name.

Everything starts from one table of (year, name) statistics built with a
single aggregation: reviews are reduced per (business, year) first, joined
to the rated businesses, and summed per name.  The ranked reports read
that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text_to_date
from reviewlens.operators import top_n_per_group

DEFAULT_YEARS = (2008, 2012, 2016, 2020)


def yearly_name_stats(business: DataFrame, reviews: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Per (year, name): review rows, review-weighted mean business stars and
    summed useful votes, for businesses rated at least 1.

    The year comes from the review date text.  A cheap prefix test on the
    raw text is pushed to the Parquet scan before the exact date parse.
    """
    prefix = None
    for y in years:
        test = F.col("date").startswith(str(y))
        prefix = test if prefix is None else prefix | test
    year = F.year(text_to_date("date"))
    per_business = (
        reviews.where(prefix)
        .select("business_id", year.alias("year"), "useful")
        .where(F.col("year").isin(list(years)))
        .groupBy("business_id", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("useful").alias("u"))
    )
    rated = business.where(F.col("stars") >= 1).select("business_id", "name", "stars")
    return (
        per_business.join(rated, "business_id", "inner")
        .groupBy("year", "name")
        .agg(
            F.sum("n").cast("bigint").alias("order_numbers"),
            (F.sum(F.col("stars") * F.col("n")) / F.sum("n")).alias("average_stars"),
            F.sum("u").cast("bigint").alias("useful_nums"),
        )
        .select(F.col("year").cast("int"), "name", "order_numbers", "average_stars", "useful_nums")
    )


def yearly_summary(stats: DataFrame, high: float = 4) -> DataFrame:
    """Per year: (year, name) groups, total reviews, and high-rated groups."""
    return stats.groupBy("year").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.sum("order_numbers").cast("bigint").alias("total_reviews"),
        F.count_if(F.col("average_stars") >= high).alias("high_rated"),
    )


def survivor_count(stats: DataFrame, first: int = 2008, last: int = 2020) -> DataFrame:
    """Number of names reviewed in both ``first`` and ``last``."""
    both = (
        stats.where(F.col("name").isNotNull() & F.col("year").isin(first, last))
        .groupBy("name")
        .agg(F.count_distinct("year").alias("k"))
        .where(F.col("k") == len({first, last}))
    )
    return both.agg(F.count(F.lit(1)).alias("survivors"))


def survivors_all_years(stats: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Names reviewed in every one of ``years``."""
    return (
        stats.where(F.col("name").isNotNull() & F.col("year").isin(list(years)))
        .groupBy("name")
        .agg(F.count_distinct("year").alias("k"))
        .where(F.col("k") == len(set(years)))
        .select("name")
    )


def _ranked(candidates: DataFrame, order, k: int) -> DataFrame:
    top = candidates.orderBy(*order).limit(k)
    return top_n_per_group(top.withColumn("_all", F.lit(0)), ["_all"], order, k).drop("_all")


def top_useful_high_rated(stats: DataFrame, year: int = 2020, k: int = 50, high: float = 4) -> DataFrame:
    """The ``k`` high-rated names of ``year`` with the most useful votes."""
    candidates = stats.where((F.col("year") == year) & F.col("name").isNotNull() & (F.col("average_stars") >= high))
    order = [F.desc_nulls_last("useful_nums"), F.desc("order_numbers"), F.asc("name")]
    return _ranked(candidates, order, k).select(
        F.col("rank").cast("int"), "year", "name", "order_numbers", "average_stars", "useful_nums"
    )


def top_survivors_high_rated(
    stats: DataFrame, survivors: DataFrame, year: int = 2020, k: int = 50, high: float = 4
) -> DataFrame:
    """The ``k`` most reviewed high-rated names of ``year`` among ``survivors``."""
    candidates = stats.where((F.col("year") == year) & (F.col("average_stars") >= high)).join(
        survivors.select("name"), "name", "left_semi"
    )
    order = [F.desc("order_numbers"), F.asc("name")]
    return _ranked(candidates, order, k).select(
        F.col("rank").cast("int"), "year", "name", "order_numbers", "average_stars", "useful_nums"
    )


def high_rated_trend(stats: DataFrame, k: int = 10, high: float = 4) -> DataFrame:
    """Per year, the ``k`` most reviewed high-rated names."""
    candidates = stats.where(F.col("name").isNotNull() & (F.col("average_stars") >= high))
    return top_n_per_group(candidates, ["year"], [F.desc("order_numbers"), F.asc("name")], k).select(
        "year", F.col("rank").cast("int"), "name", "order_numbers"
    )


YEARLY_NAME_STATS_SQL = """
WITH rv AS (
  SELECT r.business_id, r.useful,
         year(CASE WHEN regexp_full_match(substr(r.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN try_cast(substr(r.date, 1, 10) AS DATE) END) AS year
  FROM reviews r)
SELECT CAST(rv.year AS INTEGER) AS year, b.name, count(*) AS order_numbers,
       avg(b.stars) AS average_stars, CAST(sum(rv.useful) AS BIGINT) AS useful_nums
FROM rv JOIN business b USING (business_id)
WHERE b.stars >= 1 AND rv.year IN (2008, 2012, 2016, 2020)
GROUP BY rv.year, b.name
"""

YEARLY_SUMMARY_SQL = """
SELECT year, count(*) AS businesses, CAST(sum(order_numbers) AS BIGINT) AS total_reviews,
       count(*) FILTER (WHERE average_stars >= 4) AS high_rated
FROM (""" + YEARLY_NAME_STATS_SQL + """) s GROUP BY year
"""

SURVIVOR_COUNT_SQL = """
SELECT count(*) AS survivors FROM (
  SELECT name FROM (""" + YEARLY_NAME_STATS_SQL + """) s
  WHERE name IS NOT NULL AND year IN (2008, 2020) GROUP BY name HAVING count(DISTINCT year) = 2)
"""

SURVIVORS_ALL_YEARS_SQL = """
SELECT name FROM (""" + YEARLY_NAME_STATS_SQL + """) s
WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT year) = 4
"""

TOP_USEFUL_HIGH_RATED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY useful_nums DESC NULLS LAST, order_numbers DESC, name) AS INTEGER) AS rank,
       year, name, order_numbers, average_stars, useful_nums
FROM (""" + YEARLY_NAME_STATS_SQL + """) s
WHERE year = 2020 AND name IS NOT NULL AND average_stars >= 4
QUALIFY rank <= 50
"""

TOP_SURVIVORS_HIGH_RATED_SQL = """
WITH s AS (""" + YEARLY_NAME_STATS_SQL + """),
     v AS (SELECT name FROM s WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT year) = 4)
SELECT CAST(row_number() OVER (ORDER BY order_numbers DESC, name) AS INTEGER) AS rank,
       year, name, order_numbers, average_stars, useful_nums
FROM s WHERE year = 2020 AND average_stars >= 4 AND name IN (SELECT name FROM v)
QUALIFY rank <= 50
"""

HIGH_RATED_TREND_SQL = """
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY order_numbers DESC, name) AS INTEGER) AS rank,
       name, order_numbers
FROM (""" + YEARLY_NAME_STATS_SQL + """) s
WHERE name IS NOT NULL AND average_stars >= 4
QUALIFY rank <= 10
"""
