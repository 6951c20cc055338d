"""Reports for business owners: fair ratings, turning points and partners with a shared audience."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import text_to_date
from reviewlens.operators import ordered_index, top_n_per_group
from reviewlens.session import staged

# Fair stars are at most this far from the exact solution.
STARS_TOLERANCE = 2e-4
# Pairs of a reviewer and a business for each task that compares two blocks of businesses.
AUDIENCE_CELL = 1 << 14
# Pairs of businesses counted at a time.
COUNTED_PAIRS = 1 << 22


def fair_business_stars(reviews: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Each business's stars as if all reviewers were equally strict.

    Every user gets a leniency and every business a quality, which together
    explain the stars best (least squares with ``penalty`` on their sizes).
    Leniencies follow from qualities, so only a table of businesses is
    solved for, by conjugate gradients; the driver sees five sums a step.
    """
    rated = reviews.where(F.col("stars").isNotNull())
    mean = rated.agg(F.avg("stars")).first()[0]
    mean = F.lit(mean).cast("double")
    pairs = staged(rated.groupBy("user_id", "business_id").agg(F.count("*").alias("n"), F.sum(F.col("stars") - mean).alias("total")))
    users = staged(pairs.groupBy("user_id").agg((F.sum("n") + penalty).alias("weight")))
    pairs = staged(pairs.join(users, "user_id"))

    def left_over(values: DataFrame, value: str) -> DataFrame:
        """Per business, the part of ``value`` that its users' leniencies take up."""
        taken = values.groupBy("user_id").agg((F.sum(value) / F.first("weight")).alias("leniency"))
        return pairs.join(taken, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("leniency")).alias("taken"))

    sizes = pairs.groupBy("business_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    start = sizes.join(left_over(pairs, "total"), "business_id")
    rest = F.col("total") - F.col("taken")
    state = staged(start.select("business_id", "n", "total", F.lit(0.0).alias("b"), rest.alias("r"), (rest / (F.col("n") + penalty)).alias("p")))
    while True:
        moved = pairs.join(state.select("business_id", "p"), "business_id").withColumn("moved", F.col("n") * F.col("p"))
        image = (F.col("n") + penalty) * F.col("p") - F.col("taken")
        state = staged(state.join(left_over(moved, "moved"), "business_id").withColumn("q", image).drop("taken"))
        over = lambda x, y: F.sum(F.col(x) * F.col(y) / (F.col("n") + penalty))
        pq, rr, rq, qq, worst = state.agg(F.sum(F.col("p") * F.col("q")), over("r", "r"), over("r", "q"), over("q", "q"), F.max(F.abs("r"))).first()
        # An error in the qualities is at most the largest residual over the penalty.
        if not worst or worst <= penalty * STARS_TOLERANCE:
            break
        step = rr / pq
        keep = max(0.0, rr - 2 * step * rq + step * step * qq) / rr
        r = F.col("r") - step * F.col("q")
        state = state.select("business_id", "n", "total", (F.col("b") + step * F.col("p")).alias("b"), r.alias("r"), (r / (F.col("n") + penalty) + keep * F.col("p")).alias("p"))
    return state.select("business_id", F.col("n").alias("reviews"), (mean + F.col("total") / F.col("n")).alias("mean_stars"), (mean + F.col("b")).alias("fair_stars"))


def rating_turning_points(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """The day that splits each business's reviews into the two most different parts.

    Reviews are summed per business and day first, so a business has at most
    as many rows to go through as there are days.
    """
    rated = reviews.select("business_id", "stars", text_to_date("date").alias("day")).dropna()
    days = rated.groupBy("business_id", "day").agg(F.count("*").alias("n"), F.sum("stars").alias("s"), F.sum(F.col("stars") * F.col("stars")).alias("ss"))
    whole = Window.partitionBy("business_id")
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    split = days.select(
        "business_id", "day", F.sum("n").over(before).alias("p"), F.sum("s").over(before).alias("ps"),
        F.sum("n").over(whole).alias("n"), F.sum("s").over(whole).alias("s"), F.sum("ss").over(whole).alias("ss"),
    ).where("p > 0")
    q, qs = F.col("n") - F.col("p"), F.col("s") - F.col("ps")
    split = split.withColumns({"q": q, "stars_before": F.col("ps") / F.col("p"), "stars_after": qs / q})
    gap = F.col("stars_before") - F.col("stars_after")
    split = split.withColumn("change", F.col("p") * F.col("q") / F.col("n") * gap * gap)
    split = split.withColumn("largest", F.max("change").over(whole))
    first = split.where("change > 1e-12 AND change >= largest * (1 - 1e-9)").groupBy("business_id").agg(
        F.min_by(F.struct("day", "p", "stars_before", "q", "stars_after", (F.col("change") / (F.col("ss") - F.col("s") * F.col("s") / F.col("n"))).alias("explained")), "day").alias("t")
    )
    return first.join(business.select("business_id", "name"), "business_id").select(
        "business_id", "name", F.col("t.day").alias("turning_date"), F.col("t.p").alias("reviews_before"), "t.stars_before",
        F.col("t.q").alias("reviews_after"), "t.stars_after", "t.explained",
    )


def _partners(met: pd.DataFrame, sizes: pd.DataFrame, users: int, n: int) -> pd.DataFrame:
    """The ``n`` strongest partners of every business ``a`` in one block, among those ``b`` of another.

    ``met`` has for each user the businesses reviewed in both blocks.
    Shared reviewers are counted for some businesses at a time, so that the
    table of counts stays small.
    """
    found = [pd.DataFrame({"a": [], "b": [], "shared": []}, dtype="int64")]
    if len(met):
        sides = {side: own.sort_values("b") for side, own in sizes.groupby("side")}
        (rows, row_sizes), (columns, column_sizes) = ((sides[s]["b"].to_numpy(), sides[s]["size"].to_numpy(dtype=float)) for s in "ab")
        lengths = met["others"].map(len).to_numpy()
        starts, others = np.cumsum(lengths) - lengths, np.searchsorted(columns, np.concatenate(met["others"].to_numpy()))
        row = np.searchsorted(rows, np.concatenate(met["own"].to_numpy()))
        user = np.repeat(np.arange(len(met)), met["own"].map(len))
        order = np.argsort(row, kind="stable")
        row, user = row[order], user[order]
        pairs = np.concatenate(([0], np.cumsum(lengths[user])))
        first = np.searchsorted(row, np.arange(len(rows) + 1))
        at = 0
        while at < len(rows):
            end = int(np.searchsorted(pairs[first], pairs[first[at]] + COUNTED_PAIRS, side="right")) - 1
            end = max(at + 1, min(end, at + COUNTED_PAIRS // len(columns), len(rows)))
            some = slice(first[at], first[end])
            times = lengths[user[some]]
            place = np.arange(times.sum()) + np.repeat(starts[user[some]] - (np.cumsum(times) - times), times)
            counts = np.bincount(np.repeat((row[some] - at) * len(columns), times) + others[place], minlength=1)
            cell = np.flatnonzero(counts)
            i, j, shared = at + cell // len(columns), cell % len(columns), counts[cell]
            likely = (rows[i] != columns[j]) & (shared * float(users) > row_sizes[i] * column_sizes[j])
            i, j, shared = i[likely], j[likely], shared[likely]
            x, y = np.minimum(row_sizes[i], column_sizes[j]), np.maximum(row_sizes[i], column_sizes[j])
            cells = [(shared, x, y), (x - shared, x, users - y), (y - shared, users - x, y), (users - x - y + shared, users - x, users - y)]
            strength = sum(k * np.log(np.where(k > 0, k, 1) * users / np.where(k > 0, r * c, 1)) for k, r, c in cells)
            own = np.searchsorted(i, np.arange(at, end + 1))
            least = np.array([np.partition(strength[p:q], -n)[-n] if q - p > n else -np.inf for p, q in zip(own, own[1:])])
            top = np.flatnonzero(strength >= least[i - at])
            order = top[np.lexsort((j[top], -strength[top], i[top]))]
            i, j, shared = i[order], j[order], shared[order]
            best = np.arange(len(i)) - np.searchsorted(i, i) < n
            found.append(pd.DataFrame({"a": rows[i[best]], "b": columns[j[best]], "shared": shared[best]}))
            at = end
    return pd.concat(found)


def shared_audience(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` businesses whose reviewers each business shares most surely beyond chance.

    ``strength`` is the log-likelihood ratio of the two audiences' table.
    There are far more pairs of businesses than reviews, so pairs are never
    shuffled: businesses are dealt into blocks, and the task of two blocks
    gets their reviewers, counts all pairs between them and keeps the best.
    """
    audience = staged(reviews.select("user_id", "business_id").distinct())
    users = audience.select("user_id").distinct().count()
    # Numbered in order of their ids, so that ties by number are ties by id.
    sizes = audience.where("business_id IS NOT NULL").groupBy("business_id").agg(F.count("*").alias("size"))
    sizes = staged(ordered_index(sizes, ["business_id"], "b", base=0))
    blocks = max(1, ceil((audience.count() / AUDIENCE_CELL) ** 0.5))
    block = (F.col("b") % blocks).cast("int")
    lists = audience.where("user_id IS NOT NULL").join(sizes, "business_id").groupBy("user_id", block.alias("i")).agg(F.collect_list(F.col("b").cast("int")).alias("own"))
    lists = staged(lists)
    met = lists.join(lists.select("user_id", F.col("i").alias("j"), F.col("own").alias("others")), "user_id")
    met = met.where("i != j OR size(own) > 1").select("i", "j", "own", "others")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sides = sizes.select("b", "size", F.lit("a").alias("side"), block.alias("i"), every.alias("j")).unionByName(
        sizes.select("b", "size", F.lit("b").alias("side"), block.alias("j"), every.alias("i"))
    )

    def search(met: pd.DataFrame, sizes: pd.DataFrame) -> pd.DataFrame:
        return _partners(met, sizes, users, n)

    pairs = met.groupBy("i", "j").cogroup(sides.groupBy("i", "j")).applyInPandas(search, "a bigint, b bigint, shared bigint")
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("b").alias(side), F.col("size").alias(f"size_{side}"), F.col("business_id").alias(f"id_{side}")), side)
    # In order of size, so that equal tables give equal numbers and ties are exact.
    both, a, b, every = F.col("shared"), F.least("size_a", "size_b"), F.greatest("size_a", "size_b"), F.lit(users)
    cells = [(both, a, b), (a - both, a, every - b), (b - both, every - a, b), (every - a - b + both, every - a, every - b)]
    cell = lambda k, row, column: F.when(k > 0, k * F.log(k * every / (row * column.cast("double")))).otherwise(0.0)
    strength = 2 * sum(cell(*c) for c in cells)
    listed = pairs.select(F.col("id_a").alias("business_id"), F.col("id_b").alias("partner_id"), "shared", strength.alias("strength"))
    ranked = top_n_per_group(listed, ["business_id"], [F.desc("strength"), F.asc("partner_id")], n)
    return ranked.select("business_id", "rank", "partner_id", "shared", "strength")


# Reference SQL (DuckDB dialect).

RATING_TURNING_POINTS_SQL = r"""
WITH r AS (SELECT business_id, stars,
                  CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                       THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day FROM reviews),
     k AS (SELECT r.business_id, r.stars, r.day, b.name FROM r JOIN business b USING (business_id) WHERE r.stars IS NOT NULL AND day IS NOT NULL),
     t AS (SELECT business_id, var_pop(stars) * count(*) AS squares FROM k GROUP BY 1),
     d AS (SELECT DISTINCT business_id, day FROM k),
     s AS (SELECT d.business_id, any_value(k.name) AS name, d.day,
                  count(*) FILTER (k.day < d.day) AS p, avg(stars) FILTER (k.day < d.day) AS x,
                  count(*) FILTER (k.day >= d.day) AS q, avg(stars) FILTER (k.day >= d.day) AS y
           FROM d JOIN k USING (business_id) GROUP BY d.business_id, d.day),
     c AS (SELECT *, p * q / (p + q) * (x - y) ** 2 AS change FROM s WHERE p > 0),
     m AS (SELECT *, max(change) OVER (PARTITION BY business_id) AS largest FROM c WHERE change > 1e-12)
SELECT business_id, name, day AS turning_date, p AS reviews_before, x AS stars_before, q AS reviews_after, y AS stars_after,
       change / squares AS explained
FROM m JOIN t USING (business_id) WHERE change >= largest * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY day) = 1
"""

SHARED_AUDIENCE_SQL = """
WITH a AS (SELECT DISTINCT user_id, business_id FROM reviews),
     n AS (SELECT count(DISTINCT user_id)::DOUBLE AS n FROM a),
     z AS (SELECT business_id, count(*)::DOUBLE AS size FROM a GROUP BY 1),
     p AS (SELECT x.business_id, y.business_id AS partner_id, count(*) AS shared
           FROM a x JOIN a y ON x.user_id = y.user_id AND x.business_id <> y.business_id GROUP BY 1, 2),
     t AS (SELECT p.*, least(u.size, v.size) AS a, greatest(u.size, v.size) AS c, n FROM p JOIN z u USING (business_id) JOIN z v ON v.business_id = partner_id, n
           WHERE shared * n > u.size * v.size),
     s AS (SELECT business_id, partner_id, shared, 2 * (
             shared * ln(shared * n / (a * c))
             + CASE WHEN a > shared THEN (a - shared) * ln((a - shared) * n / (a * (n - c))) ELSE 0 END
             + CASE WHEN c > shared THEN (c - shared) * ln((c - shared) * n / ((n - a) * c)) ELSE 0 END
             + CASE WHEN n - a - c + shared > 0 THEN (n - a - c + shared) * ln((n - a - c + shared) * n / ((n - a) * (n - c))) ELSE 0 END) AS strength
           FROM t)
SELECT business_id, CAST(row_number() OVER w AS INTEGER) AS rank, partner_id, shared, strength FROM s
WINDOW w AS (PARTITION BY business_id ORDER BY strength DESC, partner_id)
QUALIFY rank <= 10
"""
