"""Queries without reference SQL, checked by exact round trips or by
recomputing their result another way."""

import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens import runs
from reviewlens.plans import recommend


def _folder(data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    return folder


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_published_tips_keep_every_row_with_unique_ids(spark, data_root, dataset):
    folder = _folder(data_root, dataset)
    raw = spark.read.parquet(f"{folder}/tips.parquet")
    published = runs.publish_tips(spark, folder)
    assert published.columns == ["tip_id", "user_id", "business_id", "date", "compliment_count"]
    assert published.count() == raw.count()
    assert published.select("tip_id").distinct().count() == raw.count()
    assert published.where(F.col("tip_id").isNull()).count() == 0
    back = published.select("user_id", "business_id", "compliment_count")
    assert back.exceptAll(raw.select("user_id", "business_id", "compliment_count")).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_business_csv_is_an_exact_round_trip(spark, data_root, dataset):
    folder = _folder(data_root, dataset)
    raw = {r.business_id: r for r in spark.read.parquet(f"{folder}/business.parquet").collect()}
    back = {r.business_id: r for r in runs.export_business_csv(spark, folder).collect()}
    assert set(back) == set(raw)
    for key, row in raw.items():
        got = back[key]
        for col in ("name", "address", "city", "state", "postal_code", "latitude", "longitude", "stars",
                    "review_count", "is_open", "categories"):
            assert got[col] == row[col], (key, col)
        for col in ("attributes", "hours"):
            if row[col] is None:
                assert got[col] is None
            else:
                want = {k: v for k, v in row[col].asDict().items() if v is not None}
                assert json.loads(got[col]) == want


def test_pair_scores_are_sigmoid_of_factor_products(spark, data_root):
    folder = _folder(data_root, "sf0.001")
    interactions = runs._interactions(spark, folder)
    model = recommend.fit_factors(recommend.training_pairs(interactions))
    users = {r.user_id: r.features for r in model.user_factors().collect()}
    items = {r.business_id: r.features for r in model.item_factors().collect()}
    pairs = recommend.training_pairs(interactions)
    for r in recommend.score_pairs(model, pairs).limit(200).collect():
        dot = sum(a * b for a, b in zip(users[r.user_id], items[r.business_id]))
        assert abs(r.score - 1 / (1 + math.exp(-dot))) < 1e-5
