"""A SparkSession configured for these jobs, for scripts and tests.

Jobs never depend on these settings for their results (all time arithmetic is
zone-free); they only tune execution.  A cluster's own session works as well.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed join
    # partitions and switch joins to broadcast once real sizes are known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for a large cluster reading tens of terabytes.  Adaptive execution
# starts from many shuffle partitions and coalesces them to about 256 MB each,
# so one setting serves every job size; skewed join partitions above 512 MB
# are split.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def get_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ticketscope", **conf: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
