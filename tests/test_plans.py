"""Plan checks: no Python evaluation, no cartesian products, pruned scans,
and the same answers whatever the input partitioning."""

import os

import pytest

from reviewlens import runs
from reviewlens.operators import group_size
from reviewlens.sources import files

REPORTS = [
    runs.reviews_by_state, runs.good_review_counts, runs.good_review_ratio, runs.bad_review_ratio,
    runs.stars_by_attribute, runs.review_star_distribution, runs.normalised_attribute_profile,
    runs.top_city_businesses, runs.five_star_locations, runs.category_counts, runs.category_review_quality,
    runs.cohort_reputation, runs.tip_review_balance, runs.elite_year_users, runs.yearly_name_stats,
    runs.high_rated_trend, runs.top_survivors_high_rated, runs.key_violations_audit, runs.review_count_drift,
    runs.quarantine_orphan_reviews, runs.dedupe_reviews, runs.clean_users, runs.tokenize_reviews,
    runs.remove_stop_words, runs.normalize_corpus, runs.ngram_terms, runs.tfidf_weights, runs.context_windows,
    runs.item_popularity, runs.star_features, runs.negative_samples, runs.training_pairs,
    runs.attribute_star_profile, runs.balance_classes, runs.sample_balanced_corpus,
    runs.member_retention, runs.nearby_rivals, runs.category_complaint_terms, runs.future_star_report,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("fn", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_no_python_or_cartesian_nodes(spark, data_root, fn):
    df = fn(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in FORBIDDEN if n in plan]


def test_year_prefix_reaches_the_scan(spark, data_root):
    df = runs.yearly_name_stats(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(date,2008)" in plan
    assert "ReadSchema: struct<business_id:string,useful:bigint,date:string>" in plan


def test_results_do_not_depend_on_partitioning(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    base = sorted(map(tuple, runs.category_review_quality(spark, folder).collect()))
    from reviewlens import sources

    original = sources.tables.read_table

    def scattered(s, f, name):
        return original(s, f, name).repartition(7)

    monkeypatch.setattr(runs, "read_table", scattered)
    again = sorted(map(tuple, runs.category_review_quality(spark, folder).collect()))
    assert again == base


def test_group_size_and_publish_table(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    got = sorted((r.k, r.v, r.n) for r in group_size(df, ["k"], "n").collect())
    assert got == [("a", 1, 2), ("a", 2, 2), ("b", 3, 1)]
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("k", StringType()), StructField("v", LongType()), StructField("w", StringType())])
    table = files.publish_table(df, "reviewlens_published", schema, id_col="row_id")
    assert table.columns == ["row_id", "k", "v", "w"]
    assert table.select("row_id").distinct().count() == 4 and table.where("w IS NOT NULL").count() == 0


def test_top_n_limits_each_group_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from reviewlens.operators import top_n_per_group

    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    out = top_n_per_group(df, ["g"], [F.desc("v")], 10)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and "WindowGroupLimit" in plan
    assert out.count() == 30
