"""Start streaming queries and replay archived feeds for backfills."""

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_diff
from pyspark.sql.streaming import StreamingQuery

from nextoffer.functions.dates import start_of_day
from nextoffer.sources.storage import OutputFolder


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``handle_batch``, storing the checkpoint and state under ``folder``.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running; without one it processes
    the available data and stops. On restart Spark retries the unfinished batch with the same batch
    ID, so the handler must be idempotent. Resetting the ``progress`` checkpoint restarts the batch
    IDs, so the query fails in that case rather than mistake new batches for retries.
    """
    output = OutputFolder(stream.sparkSession, folder)

    def validate_and_handle_batch(df: DataFrame, batch_id: int) -> None:
        query_info = {
            "id": df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        }
        if not output.has_report("stream"):
            output.report_once("stream", query_info)
        if output.read_report("stream") != query_info:
            raise RuntimeError(
                f"{folder} belongs to another stream; restore its progress folder"
            )
        handle_batch(df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").foreachBatch(
        validate_and_handle_batch
    )
    return writer.trigger(**trigger).start(checkpointLocation=f"{folder}/progress")


def split_into_batches(
    feed: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a stored feed into batches that cover equal time ranges of ``arrival_col``."""
    seconds = timestamp_diff("second", start_of_day(date.min), col(arrival_col))
    min_seconds, max_seconds = feed.agg(F.min(seconds), F.max(seconds)).first()
    if min_seconds is None:
        return []
    duration = (max_seconds - min_seconds) // num_batches + 1
    lower_bounds = range(min_seconds, max_seconds + 1, duration)
    return [
        feed.filter(seconds.between(lower, lower + duration - 1))
        for lower in lower_bounds
    ]


def replay_as_stream(feed: DataFrame, num_batches: int, folder: str) -> DataFrame:
    """Write a feed to a new ``folder`` and stream it back in about ``num_batches`` batches."""
    rows_per_file = math.ceil(
        feed.count() / num_batches / max(feed.rdd.getNumPartitions(), 1)
    )
    feed.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    reader = feed.sparkSession.readStream.schema(feed.schema)
    max_files = files_per_trigger(feed.sparkSession, folder, num_batches)
    return reader.option("maxFilesPerTrigger", max_files).parquet(folder)


def files_per_trigger(spark: SparkSession, folder: str, num_batches: int) -> int:
    """Return the ``maxFilesPerTrigger`` needed to process ``folder`` in ``num_batches`` batches."""
    files = spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True
    ).inputFiles()
    return max(math.ceil(len(files) / num_batches), 1)
