"""Save and load the trained model as a Parquet table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextoffer.sources.storage import OutputFolder, is_write_complete

MODEL_TABLE = "model"
MODEL_SCHEMA = "prefix array<string>, recs array<string>, level int"


def save_model(model_df: DataFrame, folder: str) -> None:
    """Save a model to ``folder``, partitioned by level."""
    OutputFolder(model_df.sparkSession, folder).write(
        MODEL_TABLE, model_df, partition_by=["level"]
    )


def load_model(
    spark: SparkSession, folder: str, levels: Sequence[int] | None = None
) -> DataFrame:
    """Load the model saved in ``folder``, reading only the partitions for ``levels`` if given."""
    path = OutputFolder(spark, folder).path(MODEL_TABLE)
    if not is_write_complete(spark, path):
        raise FileNotFoundError(f"no complete model in {folder}")
    model_df = (
        spark.read.schema(MODEL_SCHEMA).parquet(path).select("level", "prefix", "recs")
    )
    return model_df if levels is None else model_df.filter(col("level").isin(*levels))
