"""Helpers for building small test DataFrames and comparing results."""

import json
import math
import uuid
from datetime import datetime, timedelta
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLES = (
    "subscriptions",
    "subscription_updates",
    "export_lines",
    "stored_matrix",
    "prior_matrix",
)
RECORD_COLUMNS = """
    customer_id long, subscription_id long, item string, status string, monthly_price string,
    billing_period string, installed_at timestamp_ntz, service_ref string,
    deactivated_at timestamp_ntz, ended_at timestamp_ntz, reactivated_at timestamp_ntz,
    first_service_at timestamp_ntz"""
EXPORT_SCHEMA = f"source_order long, {RECORD_COLUMNS}"
UPDATE_SCHEMA = f"update_id long, changed_at timestamp_ntz, delivered_at timestamp_ntz, {RECORD_COLUMNS}"


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts and a DDL schema."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def day(day_number):
    """Return midnight on the given day, where day 1 is 2016-01-01."""
    return datetime(2016, 1, 1) + timedelta(days=day_number - 1)


def record(customer, subscription, item, installed=day(1), **overrides):
    """Build an active, paid subscription record, then apply ``overrides``."""
    return {
        "customer_id": customer,
        "subscription_id": subscription,
        "item": item,
        "status": "Ativo",
        "monthly_price": "10,00",
        "installed_at": installed,
    } | overrides


def update(update_id, *record_args, **overrides):
    """Build an update record with no delivery delay, then apply ``overrides``."""
    timestamps = {"changed_at": day(700), "delivered_at": day(700)}
    return {"update_id": update_id} | timestamps | record(*record_args, **overrides)


def make_purchase_records(histories):
    """Build records in which each customer buys the listed products on consecutive days."""
    return [
        record(customer, customer * 1000 + i, item, day(i + 1))
        for customer, items in histories.items()
        for i, item in enumerate(items)
    ]


def create_export_df(spark, records):
    """Create an export DataFrame with ``source_order`` set to each record's input position."""
    return create_df(
        spark,
        [{"source_order": i} | row for i, row in enumerate(records)],
        EXPORT_SCHEMA,
    )


def create_updates_df(spark, updates):
    return create_df(spark, updates, UPDATE_SCHEMA)


def create_matrix_df(spark, recs_by_key, width=3):
    """Create a wide recommendation matrix from recommendation lists keyed by history key."""
    rank_columns = "".join(f", rec_{rank} string" for rank in range(1, width + 1))
    return create_df(
        spark,
        [(key, *recs) for key, recs in recs_by_key.items()],
        f"history_key string{rank_columns}",
    )


def write_export_file(path, lines):
    """Write a Latin-1 export file containing a header followed by ``lines``."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(
        "".join(f"{line}\n" for line in ["header", *lines]).encode("latin-1")
    )


def report(report_dir, name):
    """Load a job's metrics from the named JSON report."""
    return json.loads((report_dir / f"{name}.json").read_text("utf-8"))


def sort_rows(rows):
    """Return rows as tuples sorted by non-float values, so rounding cannot affect the order."""
    return sorted(
        map(tuple, rows), key=lambda row: repr([v for v in row if type(v) is not float])
    )


def assert_rows_equal(result, expected):
    """Assert that the rows match ``expected``, ignoring order and floating-point rounding."""
    rows = result if isinstance(result, list) else result.collect()
    actual = sort_rows(rows)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, rel=1e-9, abs=1e-9) if type(v) is float else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row)


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def compute_roc_auc(scores, labels):
    """Compute the area under the ROC curve from average ranks."""
    ranks = pd.Series(list(scores)).rank()
    is_positive = pd.Series(list(labels)) == 1
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def brute_force_kendall_tau(columns):
    """Return Kendall's tau-b and the row count for each column pair by comparing all row pairs."""
    signs = {
        name: np.sign(np.subtract.outer(*[np.asarray(v)] * 2))
        for name, v in columns.items()
    }
    results = []
    for (x_name, x), (y_name, y) in combinations(signs.items(), 2):
        denominator = math.sqrt(np.abs(x).sum() * np.abs(y).sum())
        results.append(
            (
                x_name,
                y_name,
                float((x * y).sum() / denominator) if denominator else None,
                len(x),
            )
        )
    return results


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_rows_read(spark, action):
    """Run ``action`` and return the number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the total shuffle write size in bytes."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
