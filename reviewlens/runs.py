"""Ready-to-run reports over a folder of Parquet tables.

Each function takes a session and a folder holding ``<table>.parquet``
files (business, users, reviews, tips, review_lines, labelled_reviews,
stem_terms, stop_words) and returns the report as a DataFrame.  Reports
that publish tables, save models or run a stream do so in fresh
sub-folders of the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import categories, cleaning, engagement, geography, insights, ratings, trends
from reviewlens.session import materialize
from reviewlens.sources.tables import read_table


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# Cleaning, publishing and audits ------------------------------------------------

def clean_business(spark: SparkSession, folder: str) -> DataFrame:
    (business,) = _tables(spark, folder, "business")
    return cleaning.clean_business(business)


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    (users,) = _tables(spark, folder, "users")
    return cleaning.clean_users(users)


def review_interactions(spark: SparkSession, folder: str) -> DataFrame:
    (reviews,) = _tables(spark, folder, "reviews")
    return cleaning.review_interactions(reviews)


def dedupe_reviews(spark: SparkSession, folder: str) -> DataFrame:
    (reviews,) = _tables(spark, folder, "reviews")
    return cleaning.dedupe_reviews(reviews)


def key_violations_audit(spark: SparkSession, folder: str) -> DataFrame:
    b, u, r, t = _tables(spark, folder, "business", "users", "reviews", "tips")
    return cleaning.key_violations(b, u, r, t)


def quarantine_orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    b, u, r = _tables(spark, folder, "business", "users", "reviews")
    return cleaning.split_orphan_reviews(b, u, r)[0]


def review_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    b, r = _tables(spark, folder, "business", "reviews")
    return cleaning.review_count_drift(b, r)


# Ratings ----------------------------------------------------------------------

def good_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    b, r = _tables(spark, folder, "business", "reviews")
    return ratings.good_review_counts(b, r)


def bad_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    b, r = _tables(spark, folder, "business", "reviews")
    return ratings.bad_review_counts(b, r)


def good_review_ratio(spark: SparkSession, folder: str) -> DataFrame:
    b, r = _tables(spark, folder, "business", "reviews")
    return ratings.good_review_ratio(b, r)


def bad_review_ratio(spark: SparkSession, folder: str) -> DataFrame:
    b, r = _tables(spark, folder, "business", "reviews")
    return ratings.bad_review_ratio(b, r)


def stars_by_attribute(spark: SparkSession, folder: str) -> DataFrame:
    b, r = _tables(spark, folder, "business", "reviews")
    return ratings.stars_by_attribute(b, r)


def attribute_star_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review stars for every normalised value of all fifteen attributes."""
    from reviewlens.sources.schemas import ATTRIBUTE_NAMES

    b, r = _tables(spark, folder, "business", "reviews")
    return ratings.stars_by_attribute(b, r, ATTRIBUTE_NAMES)


def review_star_distribution(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _tables(spark, folder, "reviews")
    return ratings.review_star_distribution(r)


def normalised_attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    (b,) = _tables(spark, folder, "business")
    return ratings.normalised_attribute_profile(b)


def fair_business_stars(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _tables(spark, folder, "reviews")
    return insights.fair_business_stars(r)


def rating_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    b, r = _tables(spark, folder, "business", "reviews")
    return insights.rating_turning_points(b, r)


# Places -----------------------------------------------------------------------

def reviews_by_state(spark: SparkSession, folder: str) -> DataFrame:
    b, r = _tables(spark, folder, "business", "reviews")
    return geography.reviews_by_state(b, r)


def top_city_businesses(spark: SparkSession, folder: str) -> DataFrame:
    (b,) = _tables(spark, folder, "business")
    return geography.top_city_businesses(b)


def top_star_distribution(spark: SparkSession, folder: str) -> DataFrame:
    (b,) = _tables(spark, folder, "business")
    return geography.top_star_distribution(geography.top_city_businesses(b))


def five_star_locations(spark: SparkSession, folder: str) -> DataFrame:
    (b,) = _tables(spark, folder, "business")
    return geography.five_star_locations(b)


def nearby_rivals(spark: SparkSession, folder: str) -> DataFrame:
    (b,) = _tables(spark, folder, "business")
    return geography.nearby_rivals(b)


# Categories -------------------------------------------------------------------

def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    (b,) = _tables(spark, folder, "business")
    return categories.category_counts(b)


def category_review_quality(spark: SparkSession, folder: str) -> DataFrame:
    b, r = _tables(spark, folder, "business", "reviews")
    return categories.category_review_quality(b, r)


def category_star_profile(spark: SparkSession, folder: str) -> DataFrame:
    b, r = _tables(spark, folder, "business", "reviews")
    return categories.category_star_profile(b, r)


def category_complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    b, r, stop = _tables(spark, folder, "business", "reviews", "stop_words")
    return categories.category_complaint_terms(b, r, stop)


# Engagement -------------------------------------------------------------------

def cohort_reputation(spark: SparkSession, folder: str) -> DataFrame:
    u, r, t = _tables(spark, folder, "users", "reviews", "tips")
    return engagement.cohort_reputation(u, r, t)


def tip_review_balance(spark: SparkSession, folder: str) -> DataFrame:
    r, t = _tables(spark, folder, "reviews", "tips")
    return engagement.tip_review_balance(r, t)


def elite_year_users(spark: SparkSession, folder: str) -> DataFrame:
    (u,) = _tables(spark, folder, "users")
    return engagement.elite_year_users(u)


def member_retention(spark: SparkSession, folder: str) -> DataFrame:
    u, r = _tables(spark, folder, "users", "reviews")
    return engagement.member_retention(u, r)


def shared_audience(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = _tables(spark, folder, "reviews")
    return insights.shared_audience(r)


# Yearly trends ----------------------------------------------------------------

def _stats(spark: SparkSession, folder: str) -> DataFrame:
    b, r = _tables(spark, folder, "business", "reviews")
    return trends.yearly_name_stats(b, r)


def yearly_name_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _stats(spark, folder)


def yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trends.yearly_summary(_stats(spark, folder))


def survivor_count(spark: SparkSession, folder: str) -> DataFrame:
    return trends.survivor_count(_stats(spark, folder))


def survivors_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the yearly tables, then find the survivors in them."""
    from reviewlens.plans import publishing
    from reviewlens.session import work_folder

    publishing.publish(spark, publishing.yearly_tables(*_tables(spark, folder, "business", "reviews")), work_folder(spark, "yearly"))
    return trends.survivors_all_years(publishing.published_yearly_stats(spark))


def top_useful_high_rated(spark: SparkSession, folder: str) -> DataFrame:
    return trends.top_useful_high_rated(_stats(spark, folder))


def top_survivors_high_rated(spark: SparkSession, folder: str) -> DataFrame:
    stats = _stats(spark, folder)
    return trends.top_survivors_high_rated(stats, trends.survivors_all_years(stats))


def high_rated_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.high_rated_trend(_stats(spark, folder))


# Text preparation -------------------------------------------------------------

def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import text

    labelled, stop, stems = _tables(spark, folder, "labelled_reviews", "stop_words", "stem_terms")
    return text.normalize_corpus(labelled, stop, stems)


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import text

    (reviews,) = _tables(spark, folder, "reviews")
    return text.tokenize_reviews(reviews)


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import text

    reviews, stop = _tables(spark, folder, "reviews", "stop_words")
    return text.remove_stop_words(reviews, stop)


def normalize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return _corpus(spark, folder)


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import text

    return text.build_vocabulary(_corpus(spark, folder))


def encode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import text

    corpus = _corpus(spark, folder)
    return text.encode_tokens(corpus, materialize(text.build_vocabulary(corpus)))


def split_corpus(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import text

    (labelled,) = _tables(spark, folder, "labelled_reviews")
    return text.split_corpus(labelled)


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import text

    (labelled,) = _tables(spark, folder, "labelled_reviews")
    return text.encode_labels(labelled)


def context_windows(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import text

    return text.context_windows(_corpus(spark, folder))


def ngram_terms(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import text

    return text.ngram_terms(_corpus(spark, folder))


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import text

    return text.tfidf_weights(text.ngram_terms(_corpus(spark, folder)))


def balance_classes(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import text

    (labelled,) = _tables(spark, folder, "labelled_reviews")
    return text.balance_classes(labelled)


def sample_balanced_corpus(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import text

    (labelled,) = _tables(spark, folder, "labelled_reviews")
    return text.sample_balanced_corpus(labelled)


# Models -----------------------------------------------------------------------

def star_features(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import models

    (b,) = _tables(spark, folder, "business")
    return models.star_features(b)


def star_feature_indexes(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import models

    (b,) = _tables(spark, folder, "business")
    return models.star_feature_indexes(models.star_features(b))


def star_regression_report(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import models

    (b,) = _tables(spark, folder, "business")
    return models.regression_report(models.fit_star_model(b).scored)


def star_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import models

    (b,) = _tables(spark, folder, "business")
    return models.feature_importances(models.fit_star_model(b).model)


def text_star_model_report(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import models

    reviews, stop = _tables(spark, folder, "reviews", "stop_words")
    model, rows = models.fit_text_star_model(reviews, stop)
    return models.text_star_report(model, rows)


def _classifier_corpus(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import models

    return models.classifier_corpus(_corpus(spark, folder))


def tfidf_classifier_report(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import models

    corpus = _classifier_corpus(spark, folder)
    return models.classifier_report(models.fit_tfidf_classifier(corpus), corpus)


def classifier_loss_history(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import models

    return models.loss_history(models.fit_tfidf_classifier(_classifier_corpus(spark, folder)))


def neural_classifier_report(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import models

    corpus = _classifier_corpus(spark, folder)
    return models.classifier_report(models.fit_neural_classifier(corpus), corpus)


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    from reviewlens.plans import models
    from reviewlens.session import work_folder

    corpus = _classifier_corpus(spark, folder)
    model = models.fit_tfidf_classifier(corpus)
    texts = models.with_terms(_corpus(spark, folder).select("text_id", F.col("tokens")))
    return models.saved_model_scoring(model, texts, work_folder(spark, "classifier"))


def embedding_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Word vectors learned on the normalised corpus, projected to two
    dimensions for its 20 most frequent tokens."""
    from pyspark.sql import functions as F

    from reviewlens.plans import models, text, word_vectors
    from reviewlens.session import staged

    corpus = staged(_corpus(spark, folder))
    vectors = word_vectors.fit_word_vectors(corpus)
    words = text.build_vocabulary(corpus, size=20).select(F.col("token").alias("word"))
    return models.embedding_projection(vectors, words)


# Recommendation ---------------------------------------------------------------

def _interactions(spark: SparkSession, folder: str) -> DataFrame:
    (reviews,) = _tables(spark, folder, "reviews")
    return cleaning.review_interactions(reviews)


def item_popularity(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import recommend

    return recommend.item_popularity(_interactions(spark, folder))


def negative_samples(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import recommend

    return recommend.negative_samples(_interactions(spark, folder))


def training_pairs(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import recommend

    return recommend.training_pairs(_interactions(spark, folder))


def _factor_model(spark: SparkSession, folder: str):
    from reviewlens.plans import recommend

    interactions = _interactions(spark, folder)
    return recommend.fit_factors(recommend.training_pairs(interactions)), interactions


def factor_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    model, _ = _factor_model(spark, folder)
    users = model.user_factors().select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("features").alias("factors"))
    items = model.item_factors().select(F.lit("business").alias("kind"), F.col("business_id").alias("id"), F.col("features").alias("factors"))
    return users.unionByName(items)


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import recommend

    model, interactions = _factor_model(spark, folder)
    return recommend.score_pairs(model, recommend.training_pairs(interactions))


def recommendation_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import recommend

    return recommend.hit_rate(_interactions(spark, folder))


def recommend_for_users(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import recommend

    model, interactions = _factor_model(spark, folder)
    return recommend.recommend_for_users(model, interactions)


def likely_customers(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import recommend

    model, interactions = _factor_model(spark, folder)
    return recommend.likely_customers(model, interactions)


def recommend_for_newcomers(spark: SparkSession, folder: str) -> DataFrame:
    """Businesses for users whose first review came in 2020 or later, by a model of the years before."""
    from pyspark.sql import functions as F

    from reviewlens.functions import text_to_date
    from reviewlens.plans import recommend

    (reviews,) = _tables(spark, folder, "reviews")
    past = reviews.where(text_to_date("date") < F.lit("2020-01-01").cast("date"))
    return recommend.recommend_for_newcomers(*map(cleaning.review_interactions, (past, reviews)))


def future_star_report(spark: SparkSession, folder: str) -> DataFrame:
    """How well effects learned from reviews before 2020 forecast later ones."""
    from reviewlens.plans import forecast

    (reviews,) = _tables(spark, folder, "reviews")
    return forecast.future_star_report(reviews)


# Streaming --------------------------------------------------------------------

def _line_stream(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.streaming import read_review_stream

    # A stream's path names a folder or a pattern; this pattern matches the
    # line table alone, be it one file or a folder of part files.
    return read_review_stream(spark, "parquet", f"{folder.rstrip('/')}/review_lines.parque[t]")


def _replay(spark: SparkSession, folder: str, transform) -> DataFrame:
    from reviewlens.session import work_folder
    from reviewlens.streaming import write_stream

    stream = _line_stream(spark, folder)
    out = work_folder(spark, "stream")
    query = write_stream(transform(stream), f"{out}/sink", f"{out}/checkpoint", interval=None)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/sink")


def split_review_stream(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.streaming import split_reviews

    return _replay(spark, folder, split_reviews)


def _saved_star_model(spark: SparkSession, folder: str):
    from pyspark.ml import PipelineModel

    from reviewlens.plans import models
    from reviewlens.session import work_folder

    reviews, stop = _tables(spark, folder, "reviews", "stop_words")
    model, _ = models.fit_text_star_model(reviews, stop)
    path = work_folder(spark, "text-star-model")
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def stream_review_scoring(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.streaming import score_reviews, split_reviews

    saved = _saved_star_model(spark, folder)
    return _replay(spark, folder, lambda lines: score_reviews(saved, split_reviews(lines)))


def live_star_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews received per hour and the mean stars that the saved model predicts for them."""
    from reviewlens.session import work_folder
    from reviewlens.streaming import follow_totals, hourly_totals, read_trend

    saved, out = _saved_star_model(spark, folder), work_folder(spark, "trend")
    totals = hourly_totals(saved, _line_stream(spark, folder))
    follow_totals(totals, f"{out}/totals", f"{out}/checkpoint", interval=None).awaitTermination()
    return read_trend(spark, f"{out}/totals")


# Publishing and export --------------------------------------------------------

def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    from reviewlens.session import work_folder
    from reviewlens.sources.files import save_table

    return save_table(df, name, work_folder(spark, f"table-{name}"))


def publish_result_tables(spark: SparkSession, folder: str) -> DataFrame:
    from reviewlens.plans import publishing
    from reviewlens.session import work_folder

    business, reviews = _tables(spark, folder, "business", "reviews")
    return publishing.publish_results(business, reviews, work_folder(spark, "results"))


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four warehouse tables and account for every row."""
    from reviewlens.plans import warehouse
    from reviewlens.session import work_folder

    return warehouse.refresh_warehouse(*_tables(spark, folder, *warehouse.TABLES), work_folder(spark, "warehouse"))


def publish_users(spark: SparkSession, folder: str) -> DataFrame:
    (users,) = _tables(spark, folder, "users")
    return _published(spark, cleaning.typed_users(users), "users")


def publish_reviews(spark: SparkSession, folder: str) -> DataFrame:
    (reviews,) = _tables(spark, folder, "reviews")
    return _published(spark, cleaning.typed_reviews(reviews), "reviews")


def publish_tips(spark: SparkSession, folder: str) -> DataFrame:
    (tips,) = _tables(spark, folder, "tips")
    return _published(spark, cleaning.typed_tips(tips), "tips")


def export_business_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the business table as CSV and return what a reader gets back."""
    from pyspark.sql.types import StringType, StructField, StructType

    from reviewlens.session import work_folder
    from reviewlens.sources.files import nested_as_json, read_csv_table, write_csv

    (business,) = _tables(spark, folder, "business")
    flat = nested_as_json(business)
    path = work_folder(spark, "business-csv")
    write_csv(flat, path)
    schema = StructType(
        [StructField(f.name, f.dataType if f.dataType.typeName() != "struct" else StringType()) for f in flat.schema.fields]
    )
    return read_csv_table(spark, path, schema)
