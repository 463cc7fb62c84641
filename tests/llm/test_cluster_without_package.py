"""Executors get all functions with the job, so the corpus jobs run where only the driver has this package."""

import os
import subprocess
import sys

import helpers

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from ticketscope.llm import jobs
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
for name in sys.argv[3:]:
    getattr(jobs, name)(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
    print("done", name)
"""
JOBS = """source_mixture near_duplicates document_languages benchmark_overlap toxic_documents page_texts section_tokens
license_notices pseudonymised_documents ranked_documents whitened_embeddings repetitive_documents""".split()


def test_corpus_jobs_run_without_the_package_on_executors(scratch):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", SCRIPT, root, helpers.data_dir("sf0.001"), *JOBS]
    ran = subprocess.run(command, cwd=scratch, env=env, capture_output=True, text=True, timeout=600)
    assert ran.returncode == 0, ran.stderr[-3000:]
    assert [line.split()[1] for line in ran.stdout.splitlines() if line.startswith("done")] == JOBS
