"""Rating reports: good and bad reviews per business, stars by attribute,
the star histogram of reviews, and the attribute value profile.

Reviews are reduced to one row per business (partial aggregation on the
map side, so a business holding a large share of reviews costs one row
per task) before they meet the business table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import normalise_attribute
from reviewlens.sources.schemas import ATTRIBUTE_NAMES

STAR_ATTRIBUTES = ("DogsAllowed", "WiFi", "NoiseLevel")


def review_tallies(reviews: DataFrame, min_good: float = 4, max_bad: float = 2) -> DataFrame:
    """Per business: all review rows, good ones (stars >= min_good) and bad
    ones (stars <= max_bad).  Null stars are neither."""
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("total_review"),
        F.count_if(F.col("stars") >= min_good).alias("good_review"),
        F.count_if(F.col("stars") <= max_bad).alias("bad_review"),
    )


def _with_business(tallies: DataFrame, business: DataFrame) -> DataFrame:
    return tallies.join(business.select("business_id", "name", "state"), "business_id", "inner")


def good_review_counts(business: DataFrame, reviews: DataFrame, min_stars: float = 4) -> DataFrame:
    """Businesses with at least one good review, most good reviews first."""
    t = _with_business(review_tallies(reviews, min_good=min_stars), business)
    return (
        t.where(F.col("good_review") > 0)
        .select("business_id", "name", "state", "good_review", "total_review")
        .orderBy(F.desc("good_review"), F.asc("business_id"))
    )


def bad_review_counts(business: DataFrame, reviews: DataFrame, max_stars: float = 2) -> DataFrame:
    """Businesses with at least one bad review, most bad reviews first."""
    t = _with_business(review_tallies(reviews, max_bad=max_stars), business)
    return (
        t.where(F.col("bad_review") > 0)
        .select("business_id", "name", "state", "bad_review", "total_review")
        .orderBy(F.desc("bad_review"), F.asc("business_id"))
    )


def _ratio(tallies: DataFrame, kind: str, more_than: int) -> DataFrame:
    count_col = f"{kind}_review"
    return (
        tallies.where((F.col("total_review") > more_than) & (F.col(count_col) > 0))
        .select(
            "business_id", "name", "state", count_col, "total_review",
            (F.col(count_col) / F.col("total_review")).alias(f"{kind}_review_ratio"),
        )
        .orderBy(F.desc(f"{kind}_review_ratio"), F.asc("business_id"))
    )


def review_ratios(
    business: DataFrame,
    reviews: DataFrame,
    min_stars: float = 4,
    max_stars: float = 2,
    more_than: int = 100,
) -> tuple[DataFrame, DataFrame]:
    """Good and bad review shares of busy businesses (more than ``more_than``
    reviews), from one shared aggregate."""
    return ratios_from_tallies(business, review_tallies(reviews, min_stars, max_stars), more_than)


def ratios_from_tallies(business: DataFrame, tallies: DataFrame, more_than: int = 100) -> tuple[DataFrame, DataFrame]:
    """Good and bad review shares from per-business tallies (see
    :func:`review_tallies`), so one aggregate can feed both reports."""
    t = _with_business(tallies, business)
    return _ratio(t, "good", more_than), _ratio(t, "bad", more_than)


def good_review_ratio(business: DataFrame, reviews: DataFrame, min_stars: float = 4, more_than: int = 100) -> DataFrame:
    """Share of good reviews for businesses with more than ``more_than`` reviews."""
    return review_ratios(business, reviews, min_stars=min_stars, more_than=more_than)[0]


def bad_review_ratio(business: DataFrame, reviews: DataFrame, max_stars: float = 2, more_than: int = 100) -> DataFrame:
    """Share of bad reviews for businesses with more than ``more_than`` reviews."""
    return review_ratios(business, reviews, max_stars=max_stars, more_than=more_than)[1]


def _unpivot_attributes(df: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and attribute, with the normalised value."""
    pairs = F.array(
        *[F.struct(F.lit(n).alias("attribute"), F.col("attributes").getField(n).alias("raw")) for n in names]
    )
    return df.select(*keep, F.inline(pairs)).select(
        *keep, "attribute", normalise_attribute("raw").alias("value")
    )


def stars_by_attribute(
    business: DataFrame, reviews: DataFrame, attributes: Sequence[str] = STAR_ATTRIBUTES
) -> DataFrame:
    """Mean review stars per normalised attribute value.

    Every matched review counts, so busy businesses weigh more.  Sums and
    counts are carried per business and only divided at the end.
    """
    per_business = reviews.groupBy("business_id").agg(
        F.sum("stars").alias("star_sum"), F.count("stars").alias("star_n")
    )
    joined = per_business.where(F.col("star_n") > 0).join(
        business.select("business_id", "attributes"), "business_id", "inner"
    )
    long = _unpivot_attributes(joined, attributes, ["star_sum", "star_n"])
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg((F.sum("star_sum") / F.sum("star_n")).alias("stars"))
    )


def review_star_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per star value and each value's share of all rated reviews."""
    counts = reviews.where(F.col("stars").isNotNull()).groupBy("stars").agg(F.count(F.lit(1)).alias("num"))
    total = counts.select(F.sum("num")).scalar()
    return counts.select("stars", "num", (F.col("num") / total).alias("share"))


def normalised_attribute_profile(business: DataFrame, attributes: Sequence[str] = ATTRIBUTE_NAMES) -> DataFrame:
    """Businesses per attribute and normalised value; a null value row
    counts null, ``None`` and missing attribute records."""
    long = _unpivot_attributes(business.select("attributes"), attributes, [])
    return long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("businesses"))


# Reference SQL (DuckDB dialect, tables as views).

_TALLIES_SQL = """
WITH t AS (SELECT business_id, count(*) AS total_review,
                  count(*) FILTER (WHERE stars >= 4) AS good_review,
                  count(*) FILTER (WHERE stars <= 2) AS bad_review
           FROM reviews GROUP BY business_id),
     j AS (SELECT t.*, b.name, b.state FROM t JOIN business b USING (business_id))
"""

GOOD_REVIEW_COUNTS_SQL = _TALLIES_SQL + """
SELECT business_id, name, state, good_review, total_review FROM j WHERE good_review > 0
ORDER BY good_review DESC, business_id
"""

BAD_REVIEW_COUNTS_SQL = _TALLIES_SQL + """
SELECT business_id, name, state, bad_review, total_review FROM j WHERE bad_review > 0
ORDER BY bad_review DESC, business_id
"""

GOOD_REVIEW_RATIO_SQL = _TALLIES_SQL + """
SELECT business_id, name, state, good_review, total_review,
       good_review / total_review AS good_review_ratio
FROM j WHERE total_review > 100 AND good_review > 0
ORDER BY good_review_ratio DESC, business_id
"""

BAD_REVIEW_RATIO_SQL = _TALLIES_SQL + """
SELECT business_id, name, state, bad_review, total_review,
       bad_review / total_review AS bad_review_ratio
FROM j WHERE total_review > 100 AND bad_review > 0
ORDER BY bad_review_ratio DESC, business_id
"""

SQL_NORMALISE = (
    "CASE WHEN {v} IS NULL OR {v} = 'None' THEN NULL "
    "ELSE regexp_replace({v}, '^u?''(.*)''$', '\\1', 's') END"
)

STARS_BY_ATTRIBUTE_SQL = """
WITH a AS (
  SELECT r.stars, x.attribute, x.raw
  FROM reviews r JOIN business b USING (business_id),
       (SELECT unnest([{'attribute': 'DogsAllowed', 'raw': b.attributes.DogsAllowed},
                       {'attribute': 'WiFi', 'raw': b.attributes.WiFi},
                       {'attribute': 'NoiseLevel', 'raw': b.attributes.NoiseLevel}], recursive := true)) x
  WHERE r.stars IS NOT NULL
)
SELECT attribute, value, avg(stars) AS stars
FROM (SELECT attribute, """ + SQL_NORMALISE.format(v="raw") + """ AS value, stars FROM a)
WHERE value IS NOT NULL
GROUP BY attribute, value
"""

REVIEW_STAR_DISTRIBUTION_SQL = """
SELECT stars, count(*) AS num, count(*) / sum(count(*)) OVER () AS share
FROM reviews WHERE stars IS NOT NULL GROUP BY stars
"""

NORMALISED_ATTRIBUTE_PROFILE_SQL = (
    "WITH a AS (SELECT x.attribute, x.raw FROM business b, (SELECT unnest(["
    + ", ".join(f"{{'attribute': '{n}', 'raw': b.attributes.{n}}}" for n in ATTRIBUTE_NAMES)
    + "], recursive := true)) x)\n"
    "SELECT attribute, " + SQL_NORMALISE.format(v="raw") + " AS value, count(*) AS businesses\n"
    "FROM a GROUP BY ALL"
)

ATTRIBUTE_STAR_PROFILE_SQL = (
    "WITH a AS (SELECT r.stars, x.attribute, x.raw FROM reviews r JOIN business b USING (business_id), "
    "(SELECT unnest(["
    + ", ".join(f"{{'attribute': '{n}', 'raw': b.attributes.{n}}}" for n in ATTRIBUTE_NAMES)
    + "], recursive := true)) x WHERE r.stars IS NOT NULL)\n"
    "SELECT attribute, value, avg(stars) AS stars FROM (SELECT attribute, "
    + SQL_NORMALISE.format(v="raw")
    + " AS value, stars FROM a) WHERE value IS NOT NULL GROUP BY attribute, value"
)
