"""Category reports: how often each category is listed, how its businesses'
reviews rate, and which words its bad reviews use more than its good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import category_list, strip_markup, tokens_of
from reviewlens.operators import drop_listed_tokens, top_n_per_group
from reviewlens.session import materialize


def _category_rows(business: DataFrame, *keep: str) -> DataFrame:
    """One row per business and category piece; null category lists skipped."""
    return business.where(F.col("categories").isNotNull()).select(
        *keep, F.explode(category_list("categories")).alias("category")
    )


def category_counts(business: DataFrame) -> DataFrame:
    """Occurrences of each category piece, most common first.

    Pieces are split at each exact comma-and-space, not trimmed and not
    deduplicated, so a repeated entry counts twice.
    """
    return (
        _category_rows(business)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("num"))
        .select(F.col("category").alias("categories"), "num")
        .orderBy(F.desc("num"), F.asc("categories"))
    )


def category_review_quality(
    business: DataFrame,
    reviews: DataFrame,
    good_over: float = 4,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Per category: matched reviews, reviews with stars above ``good_over``,
    their rate, and how many times the category is listed.

    Reviews are tallied per business first; each business's tallies are
    then spread over its category pieces.  ``counts`` may be a previously
    written category count table (columns ``categories, num``).
    """
    per_business = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("stars") > good_over).alias("good")
    )
    spread = _category_rows(business, "business_id").join(per_business, "business_id", "inner")
    quality = spread.groupBy("category").agg(
        F.sum("n").cast("bigint").alias("sum_reviews"), F.sum("good").cast("bigint").alias("good_reviews")
    )
    if counts is None:
        counts = category_counts(business)
    counts = counts.select(F.col("categories").alias("category"), F.col("num").cast("bigint"))
    return quality.join(counts, "category", "left").select(
        "category", "sum_reviews", "good_reviews",
        (F.col("good_reviews") / F.col("sum_reviews")).alias("good_rate"),
        "num",
    )


def category_star_profile(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category: rated businesses listing it, their mean stars, and the
    mean business stars weighted by each business's matched reviews.

    Categories are split as in :func:`category_counts`; businesses without
    stars are left out.  A category whose businesses have no reviews gets a
    null weighted mean.
    """
    per_business = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    rated = business.where(F.col("stars").isNotNull()).select("business_id", "stars", "categories")
    spread = _category_rows(rated, "business_id", "stars").join(per_business, "business_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return spread.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("stars").alias("mean_stars"),
        F.try_divide(F.sum(F.col("stars") * n), F.sum(n)).alias("review_weighted_stars"),
        F.sum(n).cast("bigint").alias("reviews"),
    )


def category_complaint_terms(
    business: DataFrame, reviews: DataFrame, stop_words: DataFrame, n: int = 20, bad_to: float = 2, good_from: float = 4
) -> DataFrame:
    """Per category the ``n`` words whose share of bad reviews exceeds that of good ones most.

    A review counts once for each word in it and each distinct category of
    its business.  Words are counted per business before they spread over
    its categories.  The empty word, which no text has, stands for the
    reviews themselves, so one pass over the texts counts both.
    Differences are ranked by exact integers, ties by word.
    """
    bad = F.col("stars") <= bad_to
    rated = reviews.where(F.col("text").isNotNull() & (bad | (F.col("stars") >= good_from))).select(
        "business_id", bad.alias("bad"), tokens_of(strip_markup(F.lower("text"))).alias("tokens")
    )
    words = drop_listed_tokens(rated, "tokens", stop_words)
    per_business = (
        words.select("business_id", "bad", F.explode(F.array_append(F.array_distinct("tokens"), F.lit(""))).alias("term"))
        .groupBy("business_id", "term")
        .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    )
    listed = business.where(F.col("categories").isNotNull()).select(
        "business_id", F.explode(F.array_distinct(category_list("categories"))).alias("category")
    )
    counts = materialize(
        per_business.join(listed, "business_id")
        .groupBy("category", "term")
        .agg(F.sum("bad").cast("decimal(18,0)").alias("bad"), F.sum("good").cast("decimal(18,0)").alias("good"))
    )
    totals = counts.where("term = '' AND bad > 0 AND good > 0").select(
        "category", F.col("bad").alias("all_bad"), F.col("good").alias("all_good")
    )
    lead = F.col("bad") * F.col("all_good") - F.col("good") * F.col("all_bad")
    ahead = counts.where("term != ''").join(totals, "category").withColumn("lead", lead).where("lead > 0")
    share = lambda part, whole: F.col(part).cast("double") / F.col(whole).cast("double")
    return top_n_per_group(ahead, ["category"], [F.desc("lead"), F.asc("term")], n).select(
        "category", "rank", "term", share("bad", "all_bad").alias("bad_share"), share("good", "all_good").alias("good_share")
    )


CATEGORY_COMPLAINT_TERMS_SQL = """
WITH r AS (SELECT row_number() OVER () AS id, business_id, stars <= 2 AS bad,
                  list_distinct(regexp_extract_all(replace(lower(text), '<br /><br />', ' '), '[a-z0-9_]+')) AS terms
           FROM reviews WHERE text IS NOT NULL AND (stars <= 2 OR stars >= 4)),
     bc AS (SELECT business_id, unnest(list_distinct(string_split(categories, ', '))) AS category
            FROM business WHERE categories IS NOT NULL),
     n AS (SELECT category, count(*) FILTER (WHERE bad) AS nb, count(*) FILTER (WHERE NOT bad) AS ng
           FROM r JOIN bc USING (business_id) GROUP BY category),
     t AS (SELECT business_id, bad, unnest(terms) AS term FROM r),
     k AS (SELECT category, term, count(*) FILTER (WHERE bad) AS b, count(*) FILTER (WHERE NOT bad) AS g
           FROM t JOIN bc USING (business_id) WHERE term NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
           GROUP BY ALL),
     o AS (SELECT category, term, b / nb AS bad_share, g / ng AS good_share,
                  row_number() OVER (PARTITION BY category ORDER BY b * ng - g * nb DESC, term) AS rank
           FROM k JOIN n USING (category) WHERE nb > 0 AND ng > 0 AND b * ng > g * nb)
SELECT category, CAST(rank AS INTEGER) AS rank, term, bad_share, good_share FROM o WHERE rank <= 20
"""

CATEGORY_COUNTS_SQL = """
SELECT categories, count(*) AS num
FROM (SELECT unnest(string_split(categories, ', ')) AS categories FROM business WHERE categories IS NOT NULL)
GROUP BY categories ORDER BY num DESC, categories
"""

CATEGORY_REVIEW_QUALITY_SQL = """
WITH bc AS (SELECT business_id, unnest(string_split(categories, ', ')) AS category
            FROM business WHERE categories IS NOT NULL),
     cnt AS (SELECT category, count(*) AS num FROM bc GROUP BY category),
     q AS (SELECT bc.category, count(*) AS sum_reviews, count(*) FILTER (WHERE r.stars > 4) AS good_reviews
           FROM reviews r JOIN bc USING (business_id) GROUP BY bc.category)
SELECT q.category, q.sum_reviews, q.good_reviews, q.good_reviews / q.sum_reviews AS good_rate, cnt.num
FROM q JOIN cnt USING (category)
"""

CATEGORY_STAR_PROFILE_SQL = """
WITH bc AS (SELECT business_id, stars, unnest(string_split(categories, ', ')) AS category
            FROM business WHERE categories IS NOT NULL AND stars IS NOT NULL),
     n AS (SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id)
SELECT category, count(*) AS businesses, avg(stars) AS mean_stars,
       sum(stars * coalesce(n.n, 0)) / sum(coalesce(n.n, 0)) AS review_weighted_stars,
       CAST(sum(coalesce(n.n, 0)) AS BIGINT) AS reviews
FROM bc LEFT JOIN n USING (business_id) GROUP BY category
"""
