"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ranking expands each shuffled row into a list, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The input to the history aggregation is already sorted by the preceding window.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # The JVM does not JIT-compile larger methods, so they run slower than without codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Every micro-batch reuses the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The first shuffle of a Parquet export is roughly the size of its input files.
INPUT_BYTES_PER_PARTITION = 128 * 1024 * 1024


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("nextoffer").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the shuffle partition count to fit the input size. AQE coalesces any excess."""
    conf_key = "spark.sql.shuffle.partitions"
    target_partitions = input_bytes // INPUT_BYTES_PER_PARTITION
    spark.conf.set(conf_key, max(int(spark.conf.get(conf_key)), target_partitions))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None or urlparse(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nextoffer-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet, which is smaller than a checkpoint and supports pruning."""
    path = make_unique_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
