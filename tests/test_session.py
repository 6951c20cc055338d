"""Jobs that cut their lineage run in a plain local session without any settings."""

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from reviewlens.operators import ordered_index
from reviewlens.session import staged

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
print("rows", staged(ordered_index(spark.range(5), ["id"])).count())
"""


def test_checkpoints_work_without_a_setting(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert "rows 5" in done.stdout, done.stderr[-2000:]
