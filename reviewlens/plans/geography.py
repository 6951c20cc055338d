"""Place reports: reviews per state, a city's leading businesses, their
star histogram, where five-star businesses are, and rivals nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import category_list
from reviewlens.operators import group_size

EARTH_KM = 6371.0


def reviews_by_state(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews (non-null ``review_id``) per business state.

    Reviews of unknown businesses drop out; a null state is its own row.
    Reviews are counted per business first, then summed per state.
    """
    per_business = reviews.groupBy("business_id").agg(F.count("review_id").alias("n"))
    return (
        per_business.join(business.select("business_id", "state"), "business_id", "inner")
        .groupBy("state")
        .agg(F.sum("n").cast("bigint").alias("review_number"))
    )


def top_city_businesses(
    business: DataFrame,
    city: str = "Vancouver",
    reviews_over: int = 50,
    stars_over: float = 3.0,
    k: int = 100,
) -> DataFrame:
    """The ``k`` leading businesses of ``city`` by stars times stored review count.

    Both thresholds are strict and the city match ignores the state.  Ties
    go to the larger review count, then stars, then the smaller id.
    """
    return (
        business.where(
            (F.col("city") == city) & (F.col("review_count") > reviews_over) & (F.col("stars") > stars_over)
        )
        .select(
            "business_id", "name", "stars", "review_count",
            (F.col("stars") * F.col("review_count")).alias("total_star"),
        )
        .orderBy(F.desc("total_star"), F.desc("review_count"), F.desc("stars"), F.asc("business_id"))
        .limit(k)
    )


def top_star_distribution(top: DataFrame) -> DataFrame:
    """Histogram of business stars over a selection of businesses."""
    return top.groupBy("stars").agg(F.count(F.lit(1)).alias("num"))


def five_star_locations(business: DataFrame, stars: float = 5.0) -> DataFrame:
    """Distinct locations of five-star businesses with counts per city name
    (across states) and per state, counted before rows with a missing city
    or state are left out."""
    five = business.where(F.col("stars") == stars).select("city", "state", "longitude", "latitude")
    # Both counts are taken over all five-star rows, before the joins drop
    # rows whose city or state is null.
    per_state = five.groupBy("state").agg(F.count(F.lit(1)).alias("num_state"))
    counted = group_size(five, ["city"], "num_city").join(per_state, "state", "inner")
    return counted.select("city", "num_city", "state", "num_state", "longitude", "latitude").distinct()


def _cube(km: float) -> list[Column]:
    """Numbers of the cube, ``km`` wide, that holds a place on the globe.

    Places at most ``km`` apart lie in the same cube or in neighbouring
    ones, at the poles and the date line too.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(a * (EARTH_KM / km)).alias(f"c{i}") for i, a in enumerate(axes)]


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the places of two aliased tables."""
    half = lambda c: F.sin(F.radians(F.col(f"{b}.{c}") - F.col(f"{a}.{c}")) / 2)
    chord = half("latitude") * half("latitude") + F.cos(F.radians(f"{a}.latitude")) * F.cos(
        F.radians(f"{b}.latitude")
    ) * half("longitude") * half("longitude")
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def nearby_rivals(business: DataFrame, km: float = 2.0) -> DataFrame:
    """Per open business: rivals within ``km``, those with higher stars, and the rivals' mean stars.

    Rivals share a category.  Each business is compared only with those
    that list one of its categories in its own or a neighbouring cube of
    the globe, so a dense city centre is dealt out by category.  A pair
    counts at the first category that it shares.  Each business also meets
    itself, which keeps businesses without rivals in the result.
    """
    placed = business.where("is_open = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL AND categories IS NOT NULL").select(
        "business_id", "stars", "latitude", "longitude", F.array_distinct(category_list("categories")).alias("categories"), *_cube(km)
    ).withColumn("category", F.explode("categories"))
    around = placed
    for c in ("c0", "c1", "c2"):
        around = around.withColumn(c, F.explode(F.array(*[F.col(c) + d for d in (-1, 0, 1)])))
    a, b = around.alias("a"), placed.alias("b")
    itself = F.col("a.business_id") == F.col("b.business_id")
    first_shared = F.array_intersect("a.categories", "b.categories")[0] == F.col("a.category")
    same_place = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("c0", "c1", "c2", "category")]
    return (
        a.join(b, [*same_place, itself | (_distance_km("a", "b") <= km), first_shared])
        .groupBy("a.business_id")
        .agg(
            F.count_if(~itself).alias("rivals"),
            F.count_if(~itself & (F.col("b.stars") > F.col("a.stars"))).alias("better_rated"),
            F.avg(F.when(~itself, F.col("b.stars"))).alias("rival_stars"),
        )
    )


NEARBY_RIVALS_SQL = """
WITH p AS (SELECT business_id, stars, radians(latitude) AS lat, radians(longitude) AS lon, string_split(categories, ', ') AS c
           FROM business WHERE is_open = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL AND categories IS NOT NULL)
SELECT a.business_id, count(b.business_id) AS rivals, count(*) FILTER (WHERE b.stars > a.stars) AS better_rated,
       avg(b.stars) AS rival_stars
FROM p a LEFT JOIN p b ON a.business_id <> b.business_id AND list_has_any(a.c, b.c)
     AND 2 * 6371 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) <= 2
GROUP BY a.business_id
"""

REVIEWS_BY_STATE_SQL = """
SELECT b.state, count(r.review_id) AS review_number
FROM reviews r JOIN business b USING (business_id)
GROUP BY b.state
"""

TOP_CITY_BUSINESSES_SQL = """
SELECT business_id, name, stars, review_count, stars * review_count AS total_star
FROM business
WHERE city = 'Vancouver' AND review_count > 50 AND stars > 3.0
ORDER BY total_star DESC, review_count DESC, stars DESC, business_id
LIMIT 100
"""

TOP_STAR_DISTRIBUTION_SQL = """
SELECT stars, count(*) AS num FROM (""" + TOP_CITY_BUSINESSES_SQL + """) t GROUP BY stars
"""

FIVE_STAR_LOCATIONS_SQL = """
WITH f AS (SELECT * FROM business WHERE stars = 5),
     c AS (SELECT city, count(*) num_city FROM f GROUP BY city),
     s AS (SELECT state, count(*) num_state FROM f GROUP BY state)
SELECT DISTINCT f.city, c.num_city, f.state, s.num_state, f.longitude, f.latitude
FROM f JOIN c ON f.city = c.city JOIN s ON f.state = s.state
"""
