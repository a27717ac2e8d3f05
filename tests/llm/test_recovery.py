"""Test that jobs recover from lost shuffle output and task code loads without clinimart installed."""

import subprocess
import sys
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle

import corpus_pipeline
from clinimart.llm import bpe
from clinimart.llm.corpus import load_documents
from clinimart.llm.minhash import MinHash
from clinimart.llm.packing import PackingConfig
from clinimart.llm.steps import SHUFFLE_CLEANUP, stored
from tests.support import get_test_data_dir


def test_pipeline_recovers_from_lost_shuffle_output(spark):
    data_dir = get_test_data_dir("sf0.001")
    expected = sorted(corpus_pipeline.run(spark, data_dir).collect())
    spark_env = spark.sparkContext._jsc.sc().env()

    def simulate_executor_loss() -> None:
        """Drop shuffle output three times, as Spark aborts a job after four consecutive failures."""
        for _ in range(3):
            time.sleep(0.6)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    df = load_documents(spark, data_dir)
    for _, stage in corpus_pipeline.STAGES:
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(simulate_executor_loss)
            df = stored(stage(spark, df, data_dir))
        future.result()
    assert sorted(df.collect()) == expected
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_task_code_unpickles_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps([MinHash(), PackingConfig(), bpe.Encoder, bpe.Decoder])
    script = "import pickle, sys; sys.modules['clinimart'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
