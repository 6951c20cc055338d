"""The command-line jobs read JSON Lines with fixed schemas and replace output."""

# Every business, user, review, tip and text line built here is made up for the tests.

import json
import os
import tempfile

from reviewlens import cli


def _write_jsonl(folder, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")


def test_reviews_by_state_job_replaces_output(spark):
    root = tempfile.mkdtemp(prefix="reviewlens-cli-")
    _write_jsonl(f"{root}/b", [{"business_id": "x", "state": "BC", "postal_code": "02134"}, {"business_id": "y", "state": None}])
    _write_jsonl(f"{root}/r", [{"review_id": "1", "business_id": "x"}, {"review_id": "2", "business_id": "y"},
                               {"review_id": "3", "business_id": "zz"}])
    args = ["reviews-by-state", "--business", f"{root}/b", "--reviews", f"{root}/r", "--out", f"{root}/out"]
    cli.main(args)
    cli.main(args)
    got = {r.state: r.review_number for r in spark.read.json(f"{root}/out").collect()}
    assert got == {"BC": 1, None: 1}


def test_yearly_stats_job_partitions_by_year(spark):
    root = tempfile.mkdtemp(prefix="reviewlens-cli-")
    _write_jsonl(f"{root}/b", [{"business_id": "x", "name": "N", "stars": 4.0}])
    _write_jsonl(f"{root}/r", [{"review_id": "1", "business_id": "x", "date": "2008-01-01 00:00:00", "useful": 2},
                               {"review_id": "2", "business_id": "x", "date": "2020-05-01 00:00:00"}])
    cli.main(["yearly-stats", "--business", f"{root}/b", "--reviews", f"{root}/r", "--out", f"{root}/out"])
    assert sorted(d for d in os.listdir(f"{root}/out/yearly_name_stats") if d.startswith("year=")) == ["year=2008", "year=2020"]
    assert spark.read.json(f"{root}/out/survivor_count").first().survivors == 1


def test_recommend_job_reads_interactions_and_saves_factors(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="reviewlens-cli-")
    cli.main(["review-interactions", "--reviews", f"{sf}/reviews.parquet", "--out", f"{root}/interactions"])
    cli.main(["recommend", "--interactions", f"{root}/interactions", "--out", f"{root}/rec"])
    from reviewlens.plans.recommend import FactorModel

    model = FactorModel.load(spark, f"{root}/rec/factors")
    assert model.user_factors().count() > 0 and model.item_factors().count() > 0
    recs = spark.read.json(f"{root}/rec/recommendations")
    assert recs.count() > 0 and recs.agg({"rank": "max"}).first()[0] <= 10


def test_publish_then_audit_the_published_tables(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="reviewlens-cli-")
    spark.sql("CREATE DATABASE IF NOT EXISTS reviewlens_cli_test")
    args = ["publish", "--database", "reviewlens_cli_test", "--out", f"{root}/tables"]
    for table in ("business", "users", "reviews", "tips"):
        args += [f"--{table}", f"{sf}/{table}.parquet"]
    cli.main(args)
    cli.main(args)
    assert spark.read.table("reviewlens_cli_test.reviews").count() == spark.read.parquet(f"{sf}/reviews.parquet").count()
    assert dict(spark.read.table("reviewlens_cli_test.users").dtypes)["member_since"] == "date"
    cli.main(["key-audit", "--database", "reviewlens_cli_test", "--out", f"{root}/audit"])
    assert spark.read.json(f"{root}/audit").count() == 7


def test_report_jobs_write_what_the_library_returns(spark, data_root):
    from reviewlens import runs

    sf = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="reviewlens-cli-")
    t = {name: f"{sf}/{name}.parquet" for name in ("business", "users", "reviews", "tips")}
    both = ["--business", t["business"], "--reviews", t["reviews"]]

    def count(path):
        return spark.read.json(path).count()

    cli.main(["clean-business", "--business", t["business"], "--out", f"{root}/cb"])
    assert count(f"{root}/cb") == runs.clean_business(spark, sf).count()
    cli.main(["clean-users", "--users", t["users"], "--out", f"{root}/cu"])
    assert count(f"{root}/cu") == runs.clean_users(spark, sf).count()
    cli.main(["dedupe-reviews", "--reviews", t["reviews"], "--out", f"{root}/dd"])
    assert count(f"{root}/dd") == runs.dedupe_reviews(spark, sf).count()
    cli.main(["quarantine-orphans", "--users", t["users"], *both, "--out", f"{root}/q"])
    assert count(f"{root}/q/quarantined") + count(f"{root}/q/linked") == spark.read.parquet(t["reviews"]).count()
    cli.main(["review-ratios", *both, "--out", f"{root}/ratios"])
    assert count(f"{root}/ratios/good_review_ratio") == runs.good_review_ratio(spark, sf).count()
    assert os.path.isdir(f"{root}/ratios/bad_review_ratio")
    cli.main(["good-review-counts", *both, "--out", f"{root}/g"])
    assert count(f"{root}/g") == runs.good_review_counts(spark, sf).count()
    cli.main(["bad-review-counts", *both, "--out", f"{root}/b"])
    assert count(f"{root}/b") == runs.bad_review_counts(spark, sf).count()
    cli.main(["stars-by-attribute", *both, "--out", f"{root}/attr"])
    assert sorted(d for d in os.listdir(f"{root}/attr")) == ["DogsAllowed", "NoiseLevel", "WiFi"]
    cli.main(["top-businesses", "--users", t["users"], "--tips", t["tips"], *both, "--out", f"{root}/top"])
    for sub in ("top_city_businesses", "top_star_distribution", "cohort_reputation", "tip_review_balance"):
        assert os.path.isdir(f"{root}/top/{sub}")
    cli.main(["five-star-locations", "--business", t["business"], "--out", f"{root}/five"])
    cli.main(["category-counts", "--business", t["business"], "--out", f"{root}/cats"])
    cli.main(["category-review-quality", *both, "--category-counts", f"{root}/cats", "--out", f"{root}/catq"])
    assert count(f"{root}/catq") == runs.category_review_quality(spark, sf).count()
    cli.main(["yearly-stats", *both, "--out", f"{root}/yearly"])
    cli.main(["survivors", "--stats", f"{root}/yearly/yearly_name_stats", "--out", f"{root}/surv"])
    assert count(f"{root}/surv/high_rated_trend") == runs.high_rated_trend(spark, sf).count()
    cli.main(["export-csv", "--business", t["business"], "--out", f"{root}/csv"])
    assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{root}/csv").count() == 15
    cli.main(["compact", "--src", f"{root}/dd", "--files", "1", "--out", f"{root}/one"])
    assert count(f"{root}/one") == count(f"{root}/dd")
    cli.main(["star-model", "--business", t["business"], "--out", f"{root}/star"])
    assert os.path.isdir(f"{root}/star/model") and os.path.isdir(f"{root}/star/predictions")


def test_text_classifier_job_saves_models_and_reports(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    root = tempfile.mkdtemp(prefix="reviewlens-cli-")
    cli.main(["text-classifiers", "--labelled", f"{sf}/labelled_reviews.parquet", "--stop-words",
              f"{sf}/stop_words.parquet", "--stem-terms", f"{sf}/stem_terms.parquet", "--out", f"{root}/clf"])
    for sub in ("tfidf_model", "neural_model"):
        assert os.path.isdir(f"{root}/clf/{sub}")
    splits = {r.split for r in spark.read.json(f"{root}/clf/tfidf_report").collect()}
    assert splits == {"train", "valid", "test"}
    assert spark.read.json(f"{root}/clf/loss_history").count() > 1
