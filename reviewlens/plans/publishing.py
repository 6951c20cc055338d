"""Publish report results as catalog tables that dashboards read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans import geography, ratings, trends
from reviewlens.session import materialize
from reviewlens.sources.files import save_tables

YEARLY_TABLE = "high_rate_restaurant_{year}"


def result_tables(business: DataFrame, reviews: DataFrame, years: Sequence[int] = trends.DEFAULT_YEARS) -> dict[str, DataFrame]:
    """Every published table's name and rows."""
    stars = materialize(ratings.stars_by_attribute(business, reviews))
    tables = {
        f"{a.lower()}_stars": stars.where(F.col("attribute") == a).select(F.col("value").alias(a.lower()), "stars")
        for a in ("DogsAllowed", "WiFi", "NoiseLevel")
    }
    good, bad = ratings.review_ratios(business, reviews)
    tables |= {"good_review_business": good, "bad_review_business": bad}
    tables["reviews_states"] = geography.reviews_by_state(business, reviews)
    return tables | yearly_tables(business, reviews, years)


def yearly_tables(business: DataFrame, reviews: DataFrame, years: Sequence[int] = trends.DEFAULT_YEARS) -> dict[str, DataFrame]:
    """The tables with every business name's reviews of one year."""
    yearly = materialize(trends.yearly_name_stats(business, reviews, years))
    columns = ["name", "order_numbers", "average_stars", "useful_nums"]
    return {YEARLY_TABLE.format(year=y): yearly.where(F.col("year") == y).select(columns) for y in years}


def publish(spark: SparkSession, tables: dict[str, DataFrame], path: str, prefix: str = "") -> DataFrame:
    """Replace the catalog tables together, stored under ``path``, and list them with their row counts."""
    save_tables(spark, {prefix + n: df for n, df in tables.items()}, {prefix + n: f"{path}/{n}" for n in tables})
    return spark.createDataFrame([(n, spark.table(prefix + n).count()) for n in tables], "table_name string, rows bigint")


def publish_results(business: DataFrame, reviews: DataFrame, path: str, prefix: str = "",
                    years: Sequence[int] = trends.DEFAULT_YEARS) -> DataFrame:
    """Replace the result tables and list them with their row counts."""
    return publish(business.sparkSession, result_tables(business, reviews, years), path, prefix)


def published_yearly_stats(spark: SparkSession, prefix: str = "", years: Sequence[int] = trends.DEFAULT_YEARS) -> DataFrame:
    """The published yearly tables as one, with their year."""
    parts = [spark.read.table(prefix + YEARLY_TABLE.format(year=y)).withColumn("year", F.lit(y)) for y in years]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
