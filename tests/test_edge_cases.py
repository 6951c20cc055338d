"""Hand-written rows for the semantics each report must keep."""

# Every business, user, review, tip and text line built here is made up for the tests.

from pyspark.sql import functions as F

from reviewlens.plans import  text, trends


def test_markup_becomes_space_and_stop_words_keep_order(spark):
    labelled = spark.createDataFrame([(1, "Tasty<br /><br />soup and THE soup", "5")], "text_id bigint, text string, label string")
    stop = spark.createDataFrame([("the",), ("and",)], "word string")
    stems = spark.createDataFrame([("soup", "sou")], "token string, stem string")
    got = text.normalize_corpus(labelled, stop, stems).first().tokens
    assert got == ["tasty", "sou", "sou"]


def test_vocabulary_ids_and_padding(spark):
    corpus = spark.createDataFrame([(1, ["a", "a", "b"])], "text_id bigint, tokens array<string>")
    vocab = text.build_vocabulary(corpus, size=1)
    assert [(v.token, v.id) for v in vocab.collect()] == [("a", 2)]
    row = text.encode_tokens(corpus, vocab, pad_to=4).first()
    assert (row.ids, row.length) == ([2, 2, 1, 0], 3)


def test_context_windows_need_seven_tokens(spark):
    corpus = spark.createDataFrame(
        [(n, [f"t{i}" for i in range(n)]) for n in (0, 6, 7, 8)], "text_id bigint, tokens array<string>"
    )
    rows = text.context_windows(corpus).collect()
    assert sorted((r.text_id, r.position) for r in rows) == [(7, 3), (8, 3), (8, 4)]
    first = [r for r in rows if r.text_id == 7][0]
    assert (first.context, first.target) == (["t0", "t1", "t2", "t4", "t5", "t6"], "t3")


def test_idf_is_smoothed_and_rows_normalised(spark):
    import math

    every = spark.createDataFrame([(1, ["a"]), (2, ["a", "b"])], "text_id bigint, terms array<string>")
    raw_a = {(r.text_id, r.term): r.weight for r in text.tfidf_weights(every).collect()}
    idf_b = math.log(3 / 2) + 1
    assert raw_a[(1, "a")] == 1.0
    assert abs(raw_a[(2, "a")] - 1 / math.sqrt(1 + idf_b**2)) < 1e-12

    with_empty = spark.createDataFrame([(1, ["a"]), (2, ["a", "b"]), (3, [])], "text_id bigint, terms array<string>")
    w = {(r.text_id, r.term): r.weight for r in text.tfidf_weights(with_empty).collect()}
    idf_a, idf_b = math.log(4 / 3) + 1, math.log(4 / 2) + 1
    assert abs(w[(2, "b")] - idf_b / math.sqrt(idf_a**2 + idf_b**2)) < 1e-12
    assert not any(k[0] == 3 for k in w)


def test_ngrams_of_short_texts(spark):
    corpus = spark.createDataFrame([(1, []), (2, ["x"]), (3, ["b", "a", "b"])], "text_id bigint, tokens array<string>")
    got = {r.text_id: r.terms for r in text.ngram_terms(corpus).collect()}
    assert got == {1: [], 2: ["x"], 3: ["a", "a b", "b", "b a"]}


def test_yearly_summary_is_a_true_sum(spark):
    stats = spark.createDataFrame(
        [(2008, "a", 2, 4.5, 1), (2008, "b", 2, 3.0, 1), (2008, None, 5, 4.0, None)],
        "year int, name string, order_numbers bigint, average_stars double, useful_nums bigint",
    )
    row = trends.yearly_summary(stats).first()
    assert (row.businesses, row.total_reviews, row.high_rated) == (3, 9, 2)


def test_survivors_need_every_year(spark):
    stats = spark.createDataFrame(
        [(2008, "a"), (2020, "a"), (2008, "b"), (2012, "b"), (2016, "b"), (2020, "b")], "year int, name string"
    )
    assert trends.survivor_count(stats).first().survivors == 2
    assert [r.name for r in trends.survivors_all_years(stats).collect()] == ["b"]
    assert F is not None
