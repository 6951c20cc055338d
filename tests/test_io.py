"""Readers and writers keep values exactly through a round trip."""

# Every business, user, review, tip and text line built here is made up for the tests.

import json
import os
import tempfile

from pyspark.sql import functions as F

from reviewlens.sources import files


def _tmp():
    return tempfile.mkdtemp(prefix="reviewlens-io-")


def test_compaction_keeps_every_line(spark):
    src, dst = _tmp() + "/parts", _tmp() + "/one"
    df = spark.createDataFrame([(i, f"téxt {i} \U0001f600") for i in range(50)], "id int, text string")
    files.write_json(df.repartition(5), src)
    files.compact_json(spark, src, dst, num_files=1)
    parts = [f for f in os.listdir(dst) if f.startswith("part-")]
    assert len(parts) == 1
    back = files.read_json(spark, dst, "id int, text string" and df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    with open(os.path.join(dst, parts[0]), encoding="utf-8") as fh:
        assert "é" in fh.read()


def test_rewrites_replace_and_partition_by_year(spark):
    out = _tmp() + "/years"
    df = spark.createDataFrame([(2008, "a"), (2020, "b")], "year int, name string")
    files.write_json(df, out, partition_by="year")
    files.write_json(df, out, partition_by="year")
    assert sorted(d for d in os.listdir(out) if d.startswith("year=")) == ["year=2008", "year=2020"]
    assert spark.read.json(out).count() == 2
    assert F is not None


def test_save_table_replaces(spark):
    df = spark.createDataFrame([(1,)], "x int")
    files.save_table(df, "reviewlens_test_table")
    back = files.save_table(df.union(df), "reviewlens_test_table")
    assert back.count() == 2


def test_published_results_are_replaced_and_feed_the_survivors(spark, data_root):
    from reviewlens import runs

    folder = os.path.join(data_root, "sf0.001")
    first, again = (sorted(map(tuple, runs.publish_result_tables(spark, folder).collect())) for _ in range(2))
    assert len(first) == 10 and first == again
    from reviewlens.plans import publishing, trends

    published = trends.survivors_all_years(publishing.published_yearly_stats(spark))
    direct = trends.survivors_all_years(runs.yearly_name_stats(spark, folder))
    assert sorted(map(tuple, published.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


def test_compaction_chooses_its_file_count(spark, tmp_path, monkeypatch):
    spark.range(1000).selectExpr("repeat('x', 99) AS value").repartition(7).write.text(str(tmp_path / "in"))
    monkeypatch.setattr(files, "COMPACT_FILE_BYTES", 50_000)
    files.compact_json(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) == 2
    assert spark.read.text(str(tmp_path / "out")).count() == 1000
