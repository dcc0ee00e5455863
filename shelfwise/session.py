"""A Spark session configured the way the jobs expect to run.

Adaptive execution re-plans joins and partition counts from runtime sizes (a small
dimension becomes a broadcast, skewed join partitions are split). The shared
checkpoint folder is where jobs keep stored tables and stream progress. Task threads
get a larger stack because FP-Growth serialises its prefix trees recursively, one level
per item of the longest basket.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

THREAD_STACK = "-Xss64m"


def build_session(master: str = "local[*]", app_name: str = "shelfwise",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.extraJavaOptions", THREAD_STACK)
               .config("spark.executor.extraJavaOptions", THREAD_STACK))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
