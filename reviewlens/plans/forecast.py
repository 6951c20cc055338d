"""Forecast a review's stars from who writes it and about which business."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import text_to_date


@dataclass
class StarEffects:
    """Mean stars, and how far each business and each user lies from it."""

    mean: float | None
    businesses: DataFrame
    users: DataFrame

    def forecast(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with a column ``forecast``, from 1 to 5; unknown ids add nothing to the mean."""
        known = pairs.join(self.businesses, "business_id", "left").join(self.users, "user_id", "left")
        effects = F.coalesce("business_effect", F.lit(0.0)) + F.coalesce("user_effect", F.lit(0.0))
        stars = F.lit(self.mean).cast("double") + effects
        return known.select(*pairs.columns, F.greatest(F.lit(1.0), F.least(F.lit(5.0), stars)).alias("forecast"))


def fit_star_effects(rated: DataFrame, business_prior: float = 5, user_prior: float = 20) -> StarEffects:
    """Learn the effects from rows ``user_id, business_id, stars``.

    An effect is a mean deviation, drawn towards zero as if that many more
    reviews (``business_prior``, ``user_prior``) had shown none; a user's
    is what their businesses' effects leave over.
    """
    mean = rated.agg(F.avg("stars")).first()[0]
    deviation = F.col("stars") - F.lit(mean).cast("double")
    shrunk = lambda d, prior: F.sum(d) / (F.count(F.lit(1)) + prior)
    businesses = rated.groupBy("business_id").agg(shrunk(deviation, business_prior).alias("business_effect"))
    left_over = rated.join(businesses, "business_id")
    users = left_over.groupBy("user_id").agg(
        shrunk(deviation - F.col("business_effect"), user_prior).alias("user_effect")
    )
    return StarEffects(mean, businesses, users)


def future_star_report(reviews: DataFrame, cutoff: str = "2020-01-01") -> DataFrame:
    """Errors of forecasts learned from reviews before ``cutoff``, on those and on later ones.

    ``baseline_rmse`` is the error of forecasting the past mean every time.
    Both periods have a row; one without reviews has null errors.
    """
    rated = reviews.where(F.col("stars").isNotNull()).select(
        "user_id", "business_id", "stars", (text_to_date("date") < F.lit(cutoff).cast("date")).alias("past")
    )
    rated = rated.where(F.col("past").isNotNull())
    effects = fit_star_effects(rated.where("past"))
    scored = effects.forecast(rated)

    def errors(period, rows):
        rmse = lambda guess: F.sqrt(F.avg(F.when(rows, (F.col("stars") - guess) * (F.col("stars") - guess))))
        baseline = F.lit(effects.mean).cast("double")
        return F.struct(
            F.lit(period).alias("period"), F.count_if(rows).alias("rows"),
            rmse(F.col("forecast")).alias("rmse"), rmse(baseline).alias("baseline_rmse"),
        )

    both = F.array(errors("past", F.col("past")), errors("future", ~F.col("past")))
    return scored.agg(both.alias("periods")).select(F.inline("periods"))
