import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        if name != "mixing":
            assert 0.7 * before < docs.count() <= before
    assert corpus_pipeline.run(spark, folder).where("offset + length > 2048").count() == 0


def test_documents_stay_without_any_language_label(spark):
    rows = [(1, "plain words", None), (2, None, None), (3, "123 ... !", None), (4, "γάτα", None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {"plain words", "γάτα", "no id"}


def test_one_row_stays_of_copies_with_the_same_id_or_none(spark):
    one, two, three = ["".join(f"{w}{i} " for i in range(30)) for w in ("first", "second", "third")]
    rows = [(7, one), (7, one), (3, one), (None, one), (None, two), (None, two), (5, two + "end"), (5, three), (5, three), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, one), (5, two + "end"), (5, three), (None, "alone")]))


def test_stages_keep_columns_whatever_their_names(spark):
    """Column names that the stages use themselves; the rows are made up for the test."""
    names = ["row", "_row", "doc", "component_id", "size", "_h", "times", "target", "bucket", "_source", "removed_lines"]
    rows = [(i, f"some plain words number {i} " * (9000 if i == 3 else 4), "en", "web", *[f"{n}{i}" for n in names]) for i in range(6)] + [(9, None, None, None, *names)]
    schema = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, schema)
    before = {tuple(r[4:]) for r in rows}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and {tuple(r[4:]) for r in kept.collect()} <= before
        assert stage(spark, docs.limit(0), "").count() == 0
