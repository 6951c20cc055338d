"""Star forecasts learn from the past alone and beat the past mean."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlens.plans.forecast import fit_star_effects, future_star_report

PAIRS = "user_id string, business_id string, stars double, date string"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecasts_beat_the_past_mean(spark, data_root, scale):
    reviews = spark.read.parquet(os.path.join(data_root, scale, "reviews.parquet"))
    report = {r.period: r for r in future_star_report(reviews).collect()}
    assert set(report) == {"past", "future"}
    assert all(r.rows >= 50 and r.rmse < r.baseline_rmse for r in report.values())


def test_effects_follow_their_formula_and_unknown_ids_get_the_mean(spark):
    # Made-up ratings: the mean is 3, business b lies one star above it.
    rows = spark.createDataFrame([("u", "b", 4.0, ""), ("v", "b", 4.0, ""), ("u", "c", 2.0, ""), ("v", "c", 2.0, "")], PAIRS)
    effects = fit_star_effects(rows, business_prior=2, user_prior=0)
    asked = spark.createDataFrame([("u", "b"), ("new", "b"), ("new", "new"), (None, None)], "user_id string, business_id string")
    got = {(r.user_id, r.business_id): r.forecast for r in effects.forecast(asked).collect()}
    assert got == {("u", "b"): 3.5, ("new", "b"): 3.5, ("new", "new"): 3.0, (None, None): 3.0}


def test_periods_without_reviews_keep_their_row(spark):
    rows = spark.createDataFrame([("u", "b", 4.0, "2019-05-01"), ("u", "b", None, "2021-01-01"), ("u", "b", 1.0, "01/02/2021")], PAIRS)
    report = {r.period: tuple(r)[1:] for r in future_star_report(rows).collect()}
    assert report == {"past": (1, 0.0, 0.0), "future": (0, None, None)}
    nothing = {r.period: tuple(r)[1:] for r in future_star_report(rows.where(F.lit(False))).collect()}
    assert nothing == {"past": (0, None, None), "future": (0, None, None)}
