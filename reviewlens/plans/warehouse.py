"""Load businesses, users, reviews and tips so that the loaded tables keep all their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans import cleaning
from reviewlens.session import staged
from reviewlens.sources.files import save_tables

TABLES = ("business", "users", "reviews", "tips")


def one_row_per_key(rows: DataFrame, key: str) -> tuple[DataFrame, int, int]:
    """Rows whose key names one row, how many exact copies were dropped, and how many conflicting rows.

    Rows equal in every column count once.  If different rows are left
    under one key, nothing tells which is right, and none stays.  Only rows
    with a repeated key are compared, so the others are never shuffled.
    """
    repeated = staged(rows.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1").select(key))
    copies = rows.join(repeated, key, "left_semi")
    different = staged(copies.distinct())
    kept = different.join(different.groupBy(key).agg(F.count("*").alias("_n")).where("_n = 1"), key, "left_semi")
    total, distinct = copies.count(), different.count()
    return rows.join(repeated, key, "left_anti").unionByName(kept), total - distinct, distinct - kept.count()


def refresh_warehouse(business: DataFrame, users: DataFrame, reviews: DataFrame, tips: DataFrame, path: str, prefix: str = "warehouse_") -> DataFrame:
    """Replace the four catalog tables and account for every input row.

    Rows are ``loaded``, or left out as ``incomplete`` (a field the reports
    need, or the key, is missing), ``repeated`` (a copy of a loaded row),
    ``conflicting`` (several different rows under one key) or ``unlinked``
    (their user or business isn't loaded).  Tips have no key, so repeated
    ones all stay.  The tables change together after everything is written.
    """
    inputs = dict(zip(TABLES, (business, users, reviews, tips)))
    total = {name: df.count() for name, df in inputs.items()}
    complete = {
        "business": cleaning.clean_business(business).where("business_id IS NOT NULL"),
        "users": cleaning.clean_users(users), "reviews": reviews.where("review_id IS NOT NULL"), "tips": tips,
    }
    outcomes, loaded = [], {}
    for name, rows in complete.items():
        complete_rows = rows.count()
        repeated = conflicting = unlinked = 0
        if name != "tips":
            rows, repeated, conflicting = one_row_per_key(rows, {"business": "business_id", "users": "user_id", "reviews": "review_id"}[name])
        if name in ("reviews", "tips"):
            for parent, key in (("business", "business_id"), ("users", "user_id")):
                rows = cleaning.with_unknown(rows, loaded[parent], key, "_unknown").where("NOT _unknown").drop("_unknown")
            rows = cleaning.typed_reviews(rows) if name == "reviews" else cleaning.typed_tips(rows)
        loaded[name] = staged(rows)
        kept = loaded[name].count()
        unlinked = complete_rows - repeated - conflicting - kept
        outcomes += [(name, "loaded", kept), (name, "incomplete", total[name] - complete_rows), (name, "repeated", repeated),
                     (name, "conflicting", conflicting), (name, "unlinked", unlinked)]
    spark = business.sparkSession
    save_tables(spark, {prefix + n: df for n, df in loaded.items()}, {prefix + n: f"{path}/{n}" for n in loaded})
    return spark.createDataFrame([o for o in outcomes if o[2] or o[1] == "loaded"], "table_name string, outcome string, rows bigint")


def loaded_tables(spark: SparkSession, prefix: str = "warehouse_") -> list[DataFrame]:
    """The loaded businesses, users, reviews and tips."""
    return [spark.table(prefix + name) for name in TABLES]


# Reference SQL (DuckDB dialect) for the account of rows.
REFRESH_WAREHOUSE_SQL = f"""
WITH b AS ({cleaning.CLEAN_BUSINESS_SQL}), u AS ({cleaning.CLEAN_USERS_SQL}),
     d AS (SELECT DISTINCT * FROM reviews),
     k AS (SELECT *, count(*) OVER (PARTITION BY review_id) AS n FROM d),
     o AS (SELECT CASE WHEN n > 1 THEN 'conflicting'
                       WHEN business_id IN (SELECT business_id FROM b) AND user_id IN (SELECT user_id FROM u) THEN 'loaded'
                       ELSE 'unlinked' END AS outcome FROM k),
     t AS (SELECT CASE WHEN business_id IN (SELECT business_id FROM b) AND user_id IN (SELECT user_id FROM u) THEN 'loaded'
                       ELSE 'unlinked' END AS outcome FROM tips),
     a AS (SELECT 'business' AS table_name, 'loaded' AS outcome, count(*) AS rows FROM b
           UNION ALL SELECT 'business', 'incomplete', (SELECT count(*) FROM business) - count(*) FROM b
           UNION ALL SELECT 'users', 'loaded', count(*) FROM u
           UNION ALL SELECT 'users', 'incomplete', (SELECT count(*) FROM users) - count(*) FROM u
           UNION ALL SELECT 'reviews', 'repeated', (SELECT count(*) FROM reviews) - count(*) FROM d
           UNION ALL SELECT 'reviews', x, count(outcome) FROM (SELECT unnest(['loaded', 'unlinked', 'conflicting']) AS x) LEFT JOIN o ON outcome = x GROUP BY x
           UNION ALL SELECT 'tips', x, count(outcome) FROM (SELECT unnest(['loaded', 'unlinked']) AS x) LEFT JOIN t ON outcome = x GROUP BY x)
SELECT table_name, outcome, CAST(rows AS BIGINT) AS rows FROM a WHERE rows > 0 OR outcome = 'loaded'
"""
