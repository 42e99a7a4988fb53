"""Jobs in a plain session, in a process of their own so that nothing has set it up before."""

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
from pyspark.sql import SparkSession
from crease.plans import feed
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("days", feed.land_polls(spark, sys.argv[1]).count())
"""


def test_first_job_of_a_plain_local_session(tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    env = {**os.environ, "PYTHONPATH": str(Path(__file__).resolve().parents[1]), "TMPDIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", JOB, folder], env=env, cwd=tmp_path, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split()[-1]) > 0
