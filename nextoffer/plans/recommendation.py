"""Jobs that publish recommendations."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    left,
    lit,
    md5,
    url_encode,
    zeroifnull,
)

from nextoffer.functions.dates import date_stamp
from nextoffer.operators.cleaning import clean_subscriptions
from nextoffer.operators.histories import build_histories
from nextoffer.operators.matrix import (
    matrix_to_lists,
    get_rank_columns,
    expand_rank_columns,
)
from nextoffer.operators.offer_value import (
    offers_by_value,
    prefix_demand_aggregates,
    with_also_owned,
)
from nextoffer.operators.ranking import train_model
from nextoffer.operators.retention import compute_survival_curves
from nextoffer.operators.scoring import (
    build_campaign_audiences,
    join_histories_to_matrix,
    score_customers,
)
from nextoffer.operators.smoothing import compute_smoothed_probabilities
from nextoffer.plans.preparation import store_load_problems
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.session import checkpoint
from nextoffer.sources.export_files import LINE_ORDER, read_export
from nextoffer.sources.export_format import DEFAULT_FORMAT, ExportFormat
from nextoffer.sources.matrices import DEFAULT_MATRIX_FORMAT, MatrixFormat, load_matrix
from nextoffer.sources.models import MODEL_TABLE, load_model, save_model
from nextoffer.sources.storage import OutputFolder, compute_fingerprint, observed

_SCORING_FIELDS = (
    "customer_id",
    "subscription_id",
    "item",
    "status",
    "price",
    "installed_at",
)


def format_export_name(stamp: str | None) -> str:
    """Return the CSV output name for histories as of the date ``stamp``."""
    return f"recommendations_{stamp or 'undated'}"


def recommend_from_files(
    spark: SparkSession,
    export_folder: str,
    matrix_path: str,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    layout: ExportFormat = DEFAULT_FORMAT,
    matrix_layout: MatrixFormat = DEFAULT_MATRIX_FORMAT,
) -> DataFrame:
    """Score export files against a wide matrix and write a dated CSV of ranked products.

    Returns the exported rows with the date ``stamp``. Customers whose key is not in the matrix are
    omitted. Rejected lines and reports are written alongside the CSV. ``matrix_path`` may be a
    release folder.
    """
    matrix = load_matrix(spark, matrix_path, matrix_layout)
    export = read_export(spark, export_folder, layout, _SCORING_FIELDS)
    store_load_problems(export, OutputFolder(spark, folder))
    cleaned = clean_subscriptions(export.records(), rules, order=LINE_ORDER)
    return export_recommendations(cleaned, matrix, folder, rules)


def export_recommendations(
    cleaned: DataFrame, matrix: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score cleaned subscriptions with a wide matrix, write the dated CSV and read it back."""
    output = OutputFolder(cleaned.sparkSession, folder)
    histories, observation = observed(
        build_histories(cleaned, rules), stamp=_latest_date_stamp()
    )
    histories = checkpoint(histories.select("customer_id", "history_key"))
    stamp = observation.get["stamp"]
    return _with_date_stamp(
        _publish(join_histories_to_matrix(histories, matrix), output, stamp), stamp
    )


def train_and_recommend(
    spark: SparkSession, export_path: str, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean a Parquet export, train on it, score it and write the dated CSV.

    Runs in four stages: histories, model, scores and CSV. A rerun skips completed stages unless
    the export files or the rules have changed. Returns each matched customer's ``recs``.
    """
    output = OutputFolder(spark, folder)
    inputs = (compute_fingerprint(spark, export_path), rules)
    lazy_histories = build_histories(
        clean_subscriptions(spark.read.parquet(export_path), rules), rules
    )

    def prepare() -> None:
        histories, observation = observed(lazy_histories, stamp=_latest_date_stamp())
        output.publish("histories", histories.write.parquet)
        output.report("histories", observation.get)

    def train() -> None:
        model = train_model(output.read_like("histories", lazy_histories), rules)
        model, observation = observed(model, width=zeroifnull(F.max(F.size("recs"))))
        save_model(model, folder)
        output.report(MODEL_TABLE, observation.get)

    def score() -> None:
        model = load_model(spark, folder).drop("level")
        scores = score_customers(
            output.read_like("histories", lazy_histories), model
        ).drop("prefix")
        output.publish("scores", scores.write.parquet)

    for name, stage in (
        ("histories", prepare),
        (MODEL_TABLE, train),
        ("scores", score),
    ):
        output.run_once(name, inputs, stage)
    stamp = output.read_report("histories")["stamp"]
    width = output.read_report(MODEL_TABLE)["width"]
    scores = spark.read.parquet(output.path("scores"))
    output.run_once(
        format_export_name(stamp),
        inputs,
        lambda: _publish(expand_rank_columns(scores, width), output, stamp),
    )
    return _with_date_stamp(scores, stamp)


def store_scores(histories: DataFrame, matrix: DataFrame, folder: str) -> DataFrame:
    """Write ``scores`` for all customers, matched or unmatched, and report both counts."""
    output = OutputFolder(histories.sparkSession, folder)
    is_matched = col("recs").isNotNull().alias("matched")
    scored = score_customers(histories, matrix_to_lists(matrix), how="left")
    scored, observation = observed(
        scored.select("customer_id", "history_key", is_matched, "recs"),
        matched=count_if("matched"),
        unmatched=count_if(~col("matched")),
    )
    scores = output.write("scores", scored)
    output.report("score_report", observation.get)
    return scores


def store_offers_by_value(
    records: DataFrame, folder: str, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write each customer's three highest-value unowned products to ``offers_by_value``."""
    columns = ["customer_id", "subscription_id", "item", "price", "installed_at"]
    cleaned = checkpoint(clean_subscriptions(records, rules).select(*columns))
    histories = build_histories(cleaned, rules).select("customer_id", "items", "prefix")
    histories = checkpoint(with_also_owned(histories, cleaned, rules))
    probabilities = compute_smoothed_probabilities(
        histories, rules=rules, **prefix_demand_aggregates()
    )
    offers = offers_by_value(
        histories,
        probabilities,
        cleaned,
        compute_survival_curves(records, as_of, rules),
    )
    return OutputFolder(records.sparkSession, folder).write("offers_by_value", offers)


def store_audiences(
    cleaned: DataFrame,
    folder: str,
    size: int = 1000,
    min_customers: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the campaign ``audiences``, partitioned by product to allow partition pruning."""
    audiences = build_campaign_audiences(cleaned, size, min_customers, rules)
    with_partition_col = audiences.withColumn(
        "campaign", _campaign_partition_value(col("item"))
    )
    output = OutputFolder(cleaned.sparkSession, folder)
    return output.write(
        "audiences", with_partition_col, partition_by=["campaign"]
    ).drop("campaign")


def load_audience(spark: SparkSession, folder: str, item: str) -> DataFrame:
    """Load one product's audience, scanning only its partition."""
    audiences = spark.read.parquet(OutputFolder(spark, folder).path("audiences"))
    matches_item = (col("campaign") == _campaign_partition_value(lit(item))) & (
        col("item") == item
    )
    return audiences.filter(matches_item).drop("campaign")


def _campaign_partition_value(item: Column) -> Column:
    """Build a path-safe partition value, since a product name may be empty or too long."""
    return concat_ws("-", lit("for"), left(url_encode(item), lit(48)), md5(item))


def _publish(wide: DataFrame, output: OutputFolder, stamp: str | None) -> DataFrame:
    rows = wide.select(*get_rank_columns(wide), "history_key", "customer_id")
    rows, observation = observed(rows, rows=count("*"))
    exported = output.write_csv(format_export_name(stamp), rows)
    report = {
        "name": format_export_name(stamp),
        "rows": observation.get["rows"],
        "columns": len(rows.columns),
    }
    output.report("export_report", report)
    return exported


def _latest_date_stamp() -> Column:
    return date_stamp(F.max("latest_at"))


def _with_date_stamp(rows: DataFrame, stamp: str | None) -> DataFrame:
    return rows.withColumn("stamp", lit(stamp).cast("string"))
