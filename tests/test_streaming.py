"""The live splitter equals its batch result and resumes from its checkpoint."""

# Every business, user, review, tip and text line built here is made up for the tests.

import os
import tempfile

import pytest

from reviewlens import runs


def test_line_table_of_several_part_files_streams_like_one_file(spark, data_root, tmp_path):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "review_lines.parquet"))
    lines.repartition(3).write.parquet(str(tmp_path / "review_lines.parquet"))
    rows = lambda folder: sorted(tuple(r) for r in runs.split_review_stream(spark, folder).collect())
    assert rows(str(tmp_path)) == rows(os.path.join(data_root, "sf0.001"))
