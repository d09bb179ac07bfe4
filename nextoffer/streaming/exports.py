"""Ingest export files exactly once as they arrive in a folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from nextoffer.functions.billing import state_of
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.sources.export_files import Export, scan_files
from nextoffer.sources.export_format import DEFAULT_FORMAT, ExportFormat
from nextoffer.sources.keyed_table import KeyedTable
from nextoffer.sources.storage import OutputFolder, hidden_files
from nextoffer.streaming import feeds

_TOTALS_SCHEMA = "file_name string, state string, records long, paid long, latest_install timestamp_ntz"


class ExportLoader:
    """Appends to ``records``, ``rejected_lines`` and ``header_differences``, and keeps file totals.

    Each batch writes its own partitions and overwrites them on retry, so no file is loaded twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        layout: ExportFormat = DEFAULT_FORMAT,
    ):
        self.rules = rules
        self.layout = layout
        self.output = OutputFolder(spark, folder)
        self.table = KeyedTable(
            spark, self.output.path("file_totals"), ["file_name", "state"]
        )

    def start(
        self,
        export_folder: str,
        files_per_batch: int = 1000,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Watch ``export_folder``. Files must arrive atomically, e.g. by renaming a hidden file.

        Files that are hidden when the stream starts are listed in the ``hidden_files`` report.
        """
        reader = self.output.spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default Spark ignores a file whose timestamp is a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        lines = scan_files(reader, export_folder, self.layout)
        hidden_paths = hidden_files(self.output.spark, export_folder)
        self.output.report("hidden_files", {"not_loaded": hidden_paths})
        return feeds.start(
            lines, partial(self._load, export_folder), self.output.root, interval
        )

    def read(self) -> DataFrame:
        """Return the record count, paid count and latest install time per file and state."""
        if not self.table.has(0):
            return self.output.spark.createDataFrame([], _TOTALS_SCHEMA)
        return self.table.read()

    def _load(self, export_folder: str, lines: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        export = Export(lines, export_folder, self.layout)
        self.output.write(
            f"header_differences/batch={batch_id}", export.header_differences()
        )
        self.output.write(f"rejected_lines/batch={batch_id}", export.rejected())
        records = self.output.write(f"records/batch={batch_id}", export.records())
        partial_totals = records.select(
            "file_name",
            state_of(col("status"), self.rules).alias("state"),
            lit(1).alias("records"),
            when(col("price") > 0, 1).otherwise(0).alias("paid"),
            col("installed_at").alias("latest_install"),
        )
        if self.table.has(0):
            # A multi-volume file can span several batches.
            previous_totals = self.table.read().join(
                export.files(), "file_name", "left_semi"
            )
            partial_totals = partial_totals.unionByName(previous_totals)
        totals = partial_totals.groupBy("file_name", "state").agg(
            F.sum("records").alias("records"),
            F.sum("paid").alias("paid"),
            F.max("latest_install").alias("latest_install"),
        )
        self.table.commit(batch_id, totals)
