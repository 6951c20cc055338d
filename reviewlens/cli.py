"""Command-line jobs: ``python -m reviewlens <job> --<table> PATH ... --out PATH``.

Each job reads its inputs with the fixed schemas (JSON Lines by default;
Parquet when the path ends in ``.parquet``; CSV with a header for the
labelled corpus when it ends in ``.csv``), runs one plan and replaces its
output, so a rerun never appends.  Jobs that write several results from
one run put them in sub-folders of ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources import files
from reviewlens.sources.schemas import INTERACTIONS_SCHEMA, RAW_SCHEMAS


def read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A raw table from JSON Lines, Parquet or (labelled corpus) CSV."""
    schema = INTERACTIONS_SCHEMA if table == "interactions" else RAW_SCHEMAS[table]
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    if path.rstrip("/").endswith(".csv"):
        return files.read_labelled_csv(spark, path, schema)
    return files.read_json(spark, path, schema)


def _job_clean_business(spark, a):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    from reviewlens.plans import cleaning

    business = read_input(spark, a.business, "business")
    written = Observation("written")
    cleaned = cleaning.clean_business(business).observe(written, F.count(F.lit(1)).alias("rows"))
    files.write_json(cleaned, a.out)
    print(f"business rows before cleaning: {business.count()}, after: {written.get['rows']}")


def _job_clean_users(spark, a):
    from reviewlens.plans import cleaning

    files.write_json(cleaning.clean_users(read_input(spark, a.users, "users")), a.out)


def _job_review_interactions(spark, a):
    from reviewlens.plans import cleaning

    files.write_json(cleaning.review_interactions(read_input(spark, a.reviews, "reviews")), a.out)


def _job_dedupe_reviews(spark, a):
    from reviewlens.plans import cleaning

    files.write_json(cleaning.dedupe_reviews(read_input(spark, a.reviews, "reviews")), a.out)


def _job_quarantine(spark, a):
    from reviewlens.plans import cleaning

    orphans, linked = cleaning.split_orphan_reviews(
        read_input(spark, a.business, "business"), read_input(spark, a.users, "users"), read_input(spark, a.reviews, "reviews")
    )
    files.write_json(orphans, f"{a.out}/quarantined")
    files.write_json(linked, f"{a.out}/linked")


def _job_publish(spark, a):
    from reviewlens.plans import cleaning

    # Tables are stored under --out, one folder per table, and replaced on rerun.
    prefix = f"{a.database}." if a.database else ""
    if a.users:
        files.save_table(cleaning.typed_users(read_input(spark, a.users, "users")), prefix + "users", f"{a.out}/users")
    if a.reviews:
        files.save_table(
            cleaning.typed_reviews(read_input(spark, a.reviews, "reviews")), prefix + "reviews", f"{a.out}/reviews"
        )
    if a.tips:
        files.save_table(cleaning.typed_tips(read_input(spark, a.tips, "tips")), prefix + "tips", f"{a.out}/tips")
    if a.business:
        files.save_table(read_input(spark, a.business, "business"), prefix + "business", f"{a.out}/business")


def _job_publish_results(spark, a):
    from reviewlens.plans import publishing

    publishing.publish_results(
        read_input(spark, a.business, "business"), read_input(spark, a.reviews, "reviews"), a.out,
        f"{a.database}." if a.database else "", tuple(int(y) for y in a.years.split(",")),
    ).show(truncate=False)


def _job_key_audit(spark, a):
    from reviewlens.plans import cleaning

    prefix = f"{a.database}." if a.database else ""
    tables = [spark.read.table(prefix + n) for n in ("business", "users", "reviews", "tips")]
    files.write_json(cleaning.key_violations(*tables), a.out)


def _job_compact(spark, a):
    files.compact_json(spark, a.src, a.out, num_files=a.files)


def _job_export_csv(spark, a):
    files.write_csv(files.nested_as_json(read_input(spark, a.business, "business")), a.out)


def _job_reviews_by_state(spark, a):
    from reviewlens.plans import geography

    files.write_json(
        geography.reviews_by_state(read_input(spark, a.business, "business"), read_input(spark, a.reviews, "reviews")), a.out
    )


def _job_good_review_counts(spark, a):
    from reviewlens.plans import ratings

    b, r = read_input(spark, a.business, "business"), read_input(spark, a.reviews, "reviews")
    files.write_json(ratings.good_review_counts(b, r), a.out)


def _job_bad_review_counts(spark, a):
    from reviewlens.plans import ratings

    b, r = read_input(spark, a.business, "business"), read_input(spark, a.reviews, "reviews")
    files.write_json(ratings.bad_review_counts(b, r), a.out)


def _job_review_ratios(spark, a):
    from reviewlens.plans import ratings

    b, r = read_input(spark, a.business, "business"), read_input(spark, a.reviews, "reviews")
    # One row per business: small enough to keep for the two writes.
    tallies = ratings.review_tallies(r).cache()
    try:
        good, bad = ratings.ratios_from_tallies(b, tallies, more_than=a.more_than)
        files.write_json(good, f"{a.out}/good_review_ratio")
        files.write_json(bad, f"{a.out}/bad_review_ratio")
    finally:
        tallies.unpersist()


def _job_stars_by_attribute(spark, a):
    from pyspark.sql import functions as F

    from reviewlens.plans import ratings

    b, r = read_input(spark, a.business, "business"), read_input(spark, a.reviews, "reviews")
    result = ratings.stars_by_attribute(b, r).cache()
    try:
        for name in ratings.STAR_ATTRIBUTES:
            files.write_json(result.where(F.col("attribute") == name).select("value", "stars"), f"{a.out}/{name}")
    finally:
        result.unpersist()


def _job_top_businesses(spark, a):
    from reviewlens.plans import engagement, geography

    b = read_input(spark, a.business, "business")
    top = geography.top_city_businesses(b, city=a.city).cache()
    try:
        files.write_json(top, f"{a.out}/top_city_businesses")
        files.write_json(geography.top_star_distribution(top), f"{a.out}/top_star_distribution")
    finally:
        top.unpersist()
    u, r, t = read_input(spark, a.users, "users"), read_input(spark, a.reviews, "reviews"), read_input(spark, a.tips, "tips")
    files.write_json(engagement.cohort_reputation(u, r, t), f"{a.out}/cohort_reputation")
    files.write_json(engagement.tip_review_balance(r, t), f"{a.out}/tip_review_balance")


def _job_five_star_locations(spark, a):
    from reviewlens.plans import geography

    files.write_json(geography.five_star_locations(read_input(spark, a.business, "business")), a.out)


def _job_category_counts(spark, a):
    from reviewlens.plans import categories

    files.write_json(categories.category_counts(read_input(spark, a.business, "business")), a.out)


def _job_category_review_quality(spark, a):
    from reviewlens.plans import categories

    counts = spark.read.schema("categories string, num bigint").json(a.category_counts) if a.category_counts else None
    b, r = read_input(spark, a.business, "business"), read_input(spark, a.reviews, "reviews")
    files.write_json(categories.category_review_quality(b, r, counts=counts), a.out)


def _job_yearly_stats(spark, a):
    from reviewlens.plans import trends

    years = tuple(int(y) for y in a.years.split(","))
    b, r = read_input(spark, a.business, "business"), read_input(spark, a.reviews, "reviews")
    files.write_json(trends.yearly_name_stats(b, r, years), f"{a.out}/yearly_name_stats", partition_by="year")
    stats = spark.read.schema(
        "name string, order_numbers bigint, average_stars double, useful_nums bigint, year int"
    ).json(f"{a.out}/yearly_name_stats")
    summary = trends.yearly_summary(stats)
    files.write_json(summary, f"{a.out}/yearly_summary")
    survivors = trends.survivor_count(stats, first=min(years), last=max(years))
    files.write_json(survivors, f"{a.out}/survivor_count")
    print("survivors:", survivors.first()[0])


def _job_survivors(spark, a):
    from reviewlens.plans import trends

    years = tuple(int(y) for y in a.years.split(","))
    if a.stats:
        stats = spark.read.schema(
            "name string, order_numbers bigint, average_stars double, useful_nums bigint, year int"
        ).json(a.stats)
    else:
        from reviewlens.plans import publishing

        stats = publishing.published_yearly_stats(spark, f"{a.database}." if a.database else "", years)
    survivors = trends.survivors_all_years(stats, years)
    files.write_json(survivors, f"{a.out}/survivors_all_years")
    files.write_json(trends.top_survivors_high_rated(stats, survivors, year=max(years)), f"{a.out}/top_survivors_high_rated")
    files.write_json(trends.top_useful_high_rated(stats, year=max(years)), f"{a.out}/top_useful_high_rated")
    files.write_json(trends.high_rated_trend(stats), f"{a.out}/high_rated_trend")


def _job_star_model(spark, a):
    from pyspark.sql import functions as F

    from reviewlens.plans import models

    fitted = models.fit_star_model(read_input(spark, a.business, "business"))
    fitted.model.write().overwrite().save(f"{a.out}/model")
    files.write_json(
        fitted.scored.where(F.col("split") == "test").select("business_id", "stars", "prediction"), f"{a.out}/predictions"
    )
    files.write_json(models.regression_report(fitted.scored), f"{a.out}/report")
    files.write_json(models.feature_importances(fitted.model), f"{a.out}/importances")


def _job_text_star_model(spark, a):
    from reviewlens.plans import models

    model, rows = models.fit_text_star_model(read_input(spark, a.reviews, "reviews"), read_input(spark, a.stop_words, "stop_words"))
    model.write().overwrite().save(f"{a.out}/model")
    files.write_json(models.text_star_report(model, rows), f"{a.out}/report")


def _job_text_classifiers(spark, a):
    from reviewlens.plans import models, text

    corpus = models.classifier_corpus(
        text.normalize_corpus(
            read_input(spark, a.labelled, "labelled_reviews"),
            read_input(spark, a.stop_words, "stop_words"),
            read_input(spark, a.stem_terms, "stem_terms"),
        )
    )
    linear = models.fit_tfidf_classifier(corpus)
    linear.save(f"{a.out}/tfidf_model")
    files.write_json(models.classifier_report(linear, corpus), f"{a.out}/tfidf_report")
    files.write_json(models.loss_history(linear), f"{a.out}/loss_history")
    neural = models.fit_neural_classifier(corpus)
    neural.write().overwrite().save(f"{a.out}/neural_model")
    files.write_json(models.classifier_report(neural, corpus), f"{a.out}/neural_report")


def _incoming_lines(spark, a):
    from reviewlens.streaming import log_lines, read_review_stream

    if a.source == "socket":
        # A socket can't be read again, so its lines are logged first.
        log = a.lines or f"{a.checkpoint}-lines"
        log_lines(read_review_stream(spark, "socket", host=a.host, port=a.port), log, f"{a.checkpoint}-log", a.interval)
        a.source, a.lines = "parquet", log
    # At most --max-files new files are read per micro-batch, so a backlog is
    # worked off in bounded batches instead of one huge one.
    return read_review_stream(spark, a.source, a.lines, maxFilesPerTrigger=a.max_files)


def _job_stream_trend(spark, a):
    from pyspark.ml import PipelineModel

    from reviewlens.streaming import follow_totals, hourly_totals

    model = PipelineModel.load(a.model)  # loaded before the stream starts
    totals = hourly_totals(model, _incoming_lines(spark, a))
    follow_totals(totals, a.out, a.checkpoint, interval=None if a.once else a.interval).awaitTermination()


def _job_stream(spark, a):
    from pyspark.ml import PipelineModel

    from reviewlens.streaming import score_reviews, split_reviews, write_stream

    pieces = split_reviews(_incoming_lines(spark, a))
    if a.model:
        model = PipelineModel.load(a.model)  # loaded before the stream starts
        pieces = score_reviews(model, pieces)
    query = write_stream(pieces, a.out, a.checkpoint, interval=None if a.once else a.interval)
    query.awaitTermination()


def _job_recommend(spark, a):
    from reviewlens.plans import recommend

    interactions = read_input(spark, a.interactions, "interactions")
    model = recommend.fit_factors(recommend.training_pairs(interactions))
    model.save(f"{a.out}/factors")
    files.write_json(recommend.recommend_for_users(model, interactions), f"{a.out}/recommendations")
    files.write_json(
        recommend.likely_customers(model, interactions, business_id=a.business_id), f"{a.out}/likely_customers"
    )


JOBS = {
    "clean-business": (_job_clean_business, ["business"]),
    "clean-users": (_job_clean_users, ["users"]),
    "review-interactions": (_job_review_interactions, ["reviews"]),
    "dedupe-reviews": (_job_dedupe_reviews, ["reviews"]),
    "quarantine-orphans": (_job_quarantine, ["business", "users", "reviews"]),
    "publish": (_job_publish, []),
    "publish-results": (_job_publish_results, ["business", "reviews"]),
    "key-audit": (_job_key_audit, []),
    "compact": (_job_compact, []),
    "export-csv": (_job_export_csv, ["business"]),
    "reviews-by-state": (_job_reviews_by_state, ["business", "reviews"]),
    "good-review-counts": (_job_good_review_counts, ["business", "reviews"]),
    "bad-review-counts": (_job_bad_review_counts, ["business", "reviews"]),
    "review-ratios": (_job_review_ratios, ["business", "reviews"]),
    "stars-by-attribute": (_job_stars_by_attribute, ["business", "reviews"]),
    "top-businesses": (_job_top_businesses, ["business", "users", "reviews", "tips"]),
    "five-star-locations": (_job_five_star_locations, ["business"]),
    "category-counts": (_job_category_counts, ["business"]),
    "category-review-quality": (_job_category_review_quality, ["business", "reviews"]),
    "yearly-stats": (_job_yearly_stats, ["business", "reviews"]),
    "survivors": (_job_survivors, []),
    "star-model": (_job_star_model, ["business"]),
    "text-star-model": (_job_text_star_model, ["reviews", "stop_words"]),
    "text-classifiers": (_job_text_classifiers, ["labelled", "stop_words", "stem_terms"]),
    "stream": (_job_stream, []),
    "stream-trend": (_job_stream_trend, ["model", "checkpoint"]),
    "recommend": (_job_recommend, ["interactions"]),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reviewlens", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=sorted(JOBS))
    for table in ("business", "users", "reviews", "tips", "labelled", "stop-words", "stem-terms", "interactions"):
        p.add_argument(f"--{table}")
    p.add_argument("--out", required=True, help="output folder (replaced)")
    p.add_argument("--src", help="folder of JSON Lines part files (compact)")
    p.add_argument("--files", type=int, help="number of output files (compact); by default it follows their size")
    p.add_argument("--database", help="catalog database of published tables")
    p.add_argument("--category-counts", help="category_counts output folder to read back")
    p.add_argument("--stats", help="per-year stats folder (survivors); by default the published tables")
    p.add_argument("--years", default="2008,2012,2016,2020")
    p.add_argument("--city", default="Vancouver")
    p.add_argument("--more-than", type=int, default=100)
    p.add_argument("--business-id", help="recommend customers for this business only")
    p.add_argument("--model", help="saved text star model folder (stream scoring)")
    p.add_argument("--source", default="parquet", choices=["parquet", "json", "socket"])
    p.add_argument("--lines", help="folder of received line records (stream); a socket's lines are logged there")
    p.add_argument("--host", default="localhost")
    p.add_argument("--port", type=int, default=9009)
    p.add_argument("--checkpoint", help="stream checkpoint folder")
    p.add_argument("--interval", default="3 seconds")
    p.add_argument("--once", action="store_true", help="process the backlog and stop")
    p.add_argument("--max-files", type=int, default=1000, help="new files per micro-batch (file sources)")
    return p


def main(argv: list[str] | None = None) -> int:
    a = parser().parse_args(argv)
    job, needed = JOBS[a.job]
    missing = [n for n in needed if getattr(a, n) is None]
    if missing:
        parser().error(f"{a.job} needs --{', --'.join(m.replace('_', '-') for m in missing)}")
    spark = SparkSession.builder.appName(f"reviewlens-{a.job}").getOrCreate()
    job(spark, a)
    return 0


if __name__ == "__main__":
    sys.exit(main())
