"""Cleaning, typing and key audits of the raw tables before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import elite_count, text_to_date
from reviewlens.session import staged

USER_COLUMNS = [
    "user_id", "name", "review_count", "member_since", "useful",
    "funny", "cool", "elite", "fans", "average_stars",
]


def clean_business(business: DataFrame) -> DataFrame:
    """Keep businesses with a rating, a category list and a state."""
    return business.dropna(how="any", subset=["stars", "categories", "state"])


def typed_users(users: DataFrame) -> DataFrame:
    """Users with the sign-up time as a date (null when it is not one)."""
    return users.withColumn("member_since", text_to_date("member_since")).select(USER_COLUMNS)


def clean_users(users: DataFrame) -> DataFrame:
    """Drop users with any missing field and count their elite years.

    A sign-up time that is not a date counts as missing.  ``num_elite`` is
    0 for an empty ``elite`` and otherwise its comma-separated entries,
    counted as written.
    """
    return (
        typed_users(users)
        .dropna(how="any", subset=USER_COLUMNS)
        .withColumn("num_elite", elite_count("elite"))
    )


def review_interactions(reviews: DataFrame) -> DataFrame:
    """The recommender's interaction rows: every review, nothing filtered.

    ``id`` repeats ``user_id`` under the name the recommender reads.
    """
    return reviews.select(
        F.col("user_id").alias("id"), "business_id", "user_id", F.col("stars").cast("double")
    )


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with the review date as a date; every delivered row kept."""
    return reviews.select(
        "review_id", "user_id", "business_id",
        F.col("stars").cast("double"),
        F.col("useful").cast("bigint"), F.col("funny").cast("bigint"), F.col("cool").cast("bigint"),
        "text", text_to_date("date").alias("date"),
    )


def typed_tips(tips: DataFrame) -> DataFrame:
    """Tips with a surrogate ``tip_id`` and the date as a date.

    Repeated rows stay separate rows, each with its own unique id.
    """
    return tips.select(
        F.monotonically_increasing_id().alias("tip_id"),
        "user_id", "business_id",
        text_to_date("date").alias("date"),
        F.col("compliment_count").cast("bigint"),
    )


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (nulls equal) to one row."""
    return reviews.distinct()


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (null included), reduced map-side before the shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def _pk_violations(name: str, counts: DataFrame, key: str) -> DataFrame:
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))
    return counts.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("constraint"), "violations"
    )


def _fk_violations(name: str, child_counts: DataFrame, fk: str, parent_counts: DataFrame, pk: str) -> DataFrame:
    keys = parent_counts.where(F.col(pk).isNotNull()).select(F.col(pk).alias(fk))
    orphans = child_counts.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("constraint"), "violations"
    )


def key_violations(business: DataFrame, users: DataFrame, reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Rows breaking the declared primary and foreign keys, one row per constraint.

    A primary-key violation is a null key or a key on more than one row
    (each such row counts).  A foreign-key violation is a non-null key with
    no parent row.  Matching is exact.  Every key column is first reduced
    to (value, rows), so the large tables shuffle distinct keys, not rows,
    and each parent's counts serve both its own check and its children's.
    """
    b_keys = _key_counts(business, "business_id")
    u_keys = _key_counts(users, "user_id")
    parts = [
        _pk_violations("business_pk", b_keys, "business_id"),
        _pk_violations("users_pk", u_keys, "user_id"),
        _pk_violations("reviews_pk", _key_counts(reviews, "review_id"), "review_id"),
        _fk_violations("reviews_user_fk", _key_counts(reviews, "user_id"), "user_id", u_keys, "user_id"),
        _fk_violations("reviews_business_fk", _key_counts(reviews, "business_id"), "business_id", b_keys, "business_id"),
        _fk_violations("tips_user_fk", _key_counts(tips, "user_id"), "user_id", u_keys, "user_id"),
        _fk_violations("tips_business_fk", _key_counts(tips, "business_id"), "business_id", b_keys, "business_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_unknown(rows: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: whether no row of ``parent`` has the row's ``key``.

    Sound data has few unknown keys.  They are found from the distinct keys
    and staged, so that the planner knows that they fit every task and the
    rows with their texts need no shuffle.
    """
    unknown = staged(rows.select(key).distinct().join(parent.select(key), key, "left_anti").where(F.col(key).isNotNull()))
    found = rows.join(unknown.withColumn(flag, F.lit(True)), key, "left")
    return found.withColumn(flag, F.coalesce(flag, F.col(key).isNull()))


def split_orphan_reviews(business: DataFrame, users: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into (orphans with a reason, linked reviews).

    A review is an orphan when its business or user matches no row.  The
    reason is ``unknown_business``, ``unknown_user`` or ``unknown_both``.
    Both outputs together give back every input row.
    """
    cols = reviews.columns
    flagged = with_unknown(with_unknown(reviews, business, "business_id", "_b"), users, "user_id", "_u")
    b_ok, u_ok = ~F.col("_b"), ~F.col("_u")
    reason = (
        F.when(~b_ok & ~u_ok, "unknown_both").when(~b_ok, "unknown_business").when(~u_ok, "unknown_user")
    )
    orphans = flagged.where(~(b_ok & u_ok)).select(*cols, reason.alias("reason"))
    linked = flagged.where(b_ok & u_ok).select(*cols)
    return orphans, linked


def review_count_drift(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Stored ``review_count`` against the reviews actually present, per business."""
    counted = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("counted"))
    return (
        business.select("business_id", F.col("review_count").alias("stored"))
        .join(counted, "business_id", "left")
        .select(
            "business_id",
            F.col("stored").cast("bigint"),
            F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"),
            (F.col("stored") - F.coalesce("counted", F.lit(0))).cast("bigint").alias("difference"),
        )
    )


# Reference SQL (DuckDB dialect, tables as views) stating what each job returns.

_SQL_DATE = (
    "CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_cast(substr({c}, 1, 10) AS DATE) END"
)


def sql_date(c: str) -> str:
    """The SQL form of :func:`text_to_date` for the reference queries."""
    return _SQL_DATE.format(c=c)


CLEAN_USERS_SQL = f"""
SELECT user_id, name, review_count, {sql_date('member_since')} AS member_since, useful, funny, cool,
       elite, fans, average_stars,
       CAST(CASE WHEN elite = '' THEN 0 ELSE len(string_split(elite, ',')) END AS INTEGER) AS num_elite
FROM users
WHERE user_id IS NOT NULL AND name IS NOT NULL AND review_count IS NOT NULL
  AND {sql_date('member_since')} IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL
  AND cool IS NOT NULL AND elite IS NOT NULL AND fans IS NOT NULL AND average_stars IS NOT NULL
"""

CLEAN_BUSINESS_SQL = """
SELECT * FROM business WHERE stars IS NOT NULL AND categories IS NOT NULL AND state IS NOT NULL
"""

REVIEW_INTERACTIONS_SQL = """
SELECT user_id AS id, business_id, user_id, stars FROM reviews
"""

PUBLISHED_USERS_SQL = f"""
SELECT user_id, name, review_count, {sql_date('member_since')} AS member_since, useful, funny, cool,
       elite, fans, average_stars
FROM users
"""

PUBLISHED_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, {sql_date('date')} AS date
FROM reviews
"""

DEDUPED_REVIEWS_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool, text, date FROM reviews
"""

KEY_VIOLATIONS_SQL = """
WITH bk AS (SELECT business_id k, count(*) n FROM business GROUP BY 1),
     uk AS (SELECT user_id k, count(*) n FROM users GROUP BY 1),
     rk AS (SELECT review_id k, count(*) n FROM reviews GROUP BY 1)
SELECT 'business_pk' AS "constraint", CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS violations FROM bk
UNION ALL SELECT 'users_pk', CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) FROM uk
UNION ALL SELECT 'reviews_pk', CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) FROM rk
UNION ALL SELECT 'reviews_user_fk', count(*) FROM reviews r
  WHERE r.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)
UNION ALL SELECT 'reviews_business_fk', count(*) FROM reviews r
  WHERE r.business_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM business b WHERE b.business_id = r.business_id)
UNION ALL SELECT 'tips_user_fk', count(*) FROM tips t
  WHERE t.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = t.user_id)
UNION ALL SELECT 'tips_business_fk', count(*) FROM tips t
  WHERE t.business_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM business b WHERE b.business_id = t.business_id)
"""

ORPHAN_REVIEWS_SQL = """
SELECT r.review_id, r.user_id, r.business_id, r.stars, r.useful, r.funny, r.cool, r.text, r.date,
       CASE WHEN b.business_id IS NULL AND u.user_id IS NULL THEN 'unknown_both'
            WHEN b.business_id IS NULL THEN 'unknown_business' ELSE 'unknown_user' END AS reason
FROM reviews r
LEFT JOIN (SELECT DISTINCT business_id FROM business) b ON b.business_id = r.business_id
LEFT JOIN (SELECT DISTINCT user_id FROM users) u ON u.user_id = r.user_id
WHERE b.business_id IS NULL OR u.user_id IS NULL
"""

REVIEW_COUNT_DRIFT_SQL = """
SELECT b.business_id, b.review_count AS stored, CAST(coalesce(c.n, 0) AS BIGINT) AS counted,
       CAST(b.review_count - coalesce(c.n, 0) AS BIGINT) AS difference
FROM business b LEFT JOIN (SELECT business_id, count(*) n FROM reviews GROUP BY 1) c
  ON b.business_id = c.business_id
"""
