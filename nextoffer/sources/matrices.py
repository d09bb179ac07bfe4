"""Load scoring matrices and track the current release."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nextoffer.operators.matrix import validate_scoring_matrix
from nextoffer.sources.storage import OutputFolder, is_write_complete, list_folder


@dataclass(frozen=True)
class MatrixFormat:
    """Key column name and rank column prefix of a stored matrix."""

    key: str = "history_key"
    rank_prefix: str = "rec_"


DEFAULT_MATRIX_FORMAT = MatrixFormat()


class Releases:
    """A folder of matrix versions, with a numbered log entry for each release or rollback.

    Versions are immutable and log entries are written atomically, so an interrupted job always
    leaves one complete current matrix.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.output = OutputFolder(spark, folder)

    def path(self, version: str) -> str:
        """Return the matrix path for ``version``."""
        return self.output.path(f"versions/{version}")

    def history(self) -> list[str]:
        """Return the published versions in release order; the last one is current."""
        log_files = list_folder(self.output.spark, self.output.path("current"))
        names = [
            file.removesuffix(".json")
            for file in log_files
            if re.fullmatch(r"\d+\.json", file)
        ]
        return [self.output.read_report(f"current/{name}")["version"] for name in names]

    def make_current(self, version: str) -> None:
        """Publish a saved version, or roll back to it."""
        if not is_write_complete(self.output.spark, self.path(version)):
            raise FileNotFoundError(f"no complete matrix in {self.path(version)}")
        history = self.history()
        if history[-1:] != [version]:
            self.output.report_once(
                f"current/{len(history):010d}", {"version": version}
            )


def resolve_matrix_path(spark: SparkSession, path: str) -> str:
    """Resolve a release folder to its current matrix path; return any other path unchanged."""
    releases = Releases(spark, path)
    history = releases.history()
    return releases.path(history[-1]) if history else path


def load_matrix(
    spark: SparkSession, path: str, layout: MatrixFormat = DEFAULT_MATRIX_FORMAT
) -> DataFrame:
    """Load and validate the scoring matrix at ``path``, or a release folder's current matrix."""
    matrix_df = spark.read.parquet(resolve_matrix_path(spark, path))
    rank_pattern = re.compile(re.escape(layout.rank_prefix) + "([0-9]+)")
    renames = {
        name: f"rec_{match[1]}"
        for name in matrix_df.columns
        if (match := rank_pattern.fullmatch(name))
    }
    return validate_scoring_matrix(
        matrix_df.withColumnsRenamed(renames | {layout.key: "history_key"})
    )
