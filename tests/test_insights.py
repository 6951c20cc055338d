"""Owner reports and the warehouse load on small rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.plans import insights, warehouse
from reviewlens.sources.files import save_table


def test_fair_stars_solve_the_least_squares(spark):
    rnd = random.Random(4)
    rows = [(f"u{min(rnd.randrange(40), rnd.randrange(40))}", f"b{int(rnd.triangular(0, 15, 0))}", float(rnd.randint(1, 5))) for _ in range(500)]
    rows += [("u1", "b0", None), ("lonely", "b99", 5.0)]
    got = {r.business_id: r for r in insights.fair_business_stars(spark.createDataFrame(rows, "user_id string, business_id string, stars double")).collect()}
    rated = [r for r in rows if r[2] is not None]
    users, items = (sorted({r[i] for r in rated}) for i in (0, 1))
    x = np.zeros((len(rated), len(users) + len(items)))
    for i, (u, b, _) in enumerate(rated):
        x[i, users.index(u)] = x[i, len(users) + items.index(b)] = 1
    stars = np.array([r[2] for r in rated])
    effects = np.linalg.solve(x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (stars - stars.mean()))
    assert got.keys() == set(items)
    for b, effect in zip(items, effects[len(users):]):
        own = [s for _, i, s in rated if i == b]
        assert abs(got[b].fair_stars - stars.mean() - effect) < 1e-3
        assert got[b].reviews == len(own) and abs(got[b].mean_stars - np.mean(own)) < 1e-9


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def test_a_failed_write_leaves_the_old_table_readable(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    save_table(df, "test_versions", str(tmp_path))
    broken = df.select(F.when(F.col("x") == 2, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("x")).cast("int").alias("x"))
    with pytest.raises(Exception, match="made up for the test"):
        save_table(broken, "test_versions", str(tmp_path))
    assert spark.table("test_versions").count() == 2
    assert save_table(spark.table("test_versions").where("x = 1"), "test_versions", str(tmp_path)).count() == 1
    assert save_table(df.withColumn("y", F.lit("new")), "test_versions", str(tmp_path)).columns == ["x", "y"]


def test_shared_audiences_are_counted_without_shuffling_pairs(spark, monkeypatch):
    rnd = random.Random(8)
    rows = sorted({(f"u{rnd.randrange(60)}", f"b{int(rnd.triangular(0, 40, 0)):02d}") for _ in range(900)}) + [("alone", "b99")]
    table = spark.createDataFrame(rows, "user_id string, business_id string")
    whole = sorted(map(tuple, insights.shared_audience(table, 4).collect()))
    monkeypatch.setattr(insights, "AUDIENCE_CELL", 50)
    monkeypatch.setattr(insights, "COUNTED_PAIRS", 64)
    blocks = insights.shared_audience(table, 4)
    assert sorted(map(tuple, blocks.collect())) == whole
    fans = {b: {u for u, x in rows if x == b} for _, b in rows}
    for business, _, partner, shared, _ in whole:
        assert shared == len(fans[business] & fans[partner]) and shared * 61 > len(fans[business]) * len(fans[partner])
