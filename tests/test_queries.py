"""Test named queries against their reference SQL on the smallest sample tables plus edge cases."""

import inspect
import json
import re
import traceback
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from nextoffer.queries import inputs, get_named_queries
from tests.support import (
    TABLES,
    assert_rows_equal,
    connect_duckdb,
    day,
    brute_force_kendall_tau,
    get_physical_plan,
    make_purchase_records,
    record,
    update,
)

QUERIES = get_named_queries()
STATED_IN_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

SLOW_OPERATORS = re.compile("Cartesian|NestedLoop|EvalPython|InPandas|InArrow")

EDGE_CASE_RECORDS = [
    *make_purchase_records(
        {-7: [None], -6: [None, "Email", None, "Site"], -5: ["", "🙂", "￮", "fim"]}
    ),
    *make_purchase_records(
        {1: ["Cloud", "Backup", "Site"], 2: ["CloudBackup", "Site"], 3: ["Email"] * 14}
    ),
    *make_purchase_records(
        {4: ["Email", 'a\\"b'], 5: ["Email", "🙂"], 6: ["Email", "￮"]}
    ),
    record(None, None, None, None, status=None, monthly_price=None),
    record(7, None, "Site", None),
    record(7, 1, "SITE", datetime(2017, 1, 31, 23, 59, 59), monthly_price=" 1,005 "),
    record(7, 2, "Site", datetime(2016, 10, 16), billing_period="Trimestral"),
    record(7, 3, "Site", datetime(1970, 1, 1), monthly_price="999999999.99"),
    record(8, 4, "Email", datetime(2017, 1, 1)),
    record(8, 5, "Email", datetime(2017, 7, 1)),
    record(None, 6, "Bought by nobody known", datetime(2017, 2, 1)),
]
EDGE_CASE_UPDATES = [
    update(3, 3, 3000, "WR"),
    update(2, 3, 3000, "Site", delivered_at=day(800)),
    *[update(4, 2, 1002, "PABX Virtual ", None)] * 2,
    update(5, None, None, None, None, status=None, monthly_price=None),
    update(6, None, 9, None, None, status=None, monthly_price=None),
    update(7, -7, 10, "Email"),
    update(8, -7, 10, "Email", monthly_price="0"),
    update(9, -7, 10, "Email", monthly_price="-0,0"),
]
# Synthetic, intentionally malformed lines.
EDGE_CASE_LINES = [
    b'"',
    b" ",
    b";" * 11,
    b";" * 12,
    b'"";"""";\xff\x85',
    b"1;1;;Ativo;1;;2017-1-1",
]
EDGE_CASE_ROWS = {
    "subscriptions": [
        {"source_order": 10**12 + i} | row for i, row in enumerate(EDGE_CASE_RECORDS)
    ],
    "subscription_updates": EDGE_CASE_UPDATES,
    "export_lines": [
        {"file_name": "only a header.csv", "line_no": 0, "raw_line": b""},
        *[
            {"file_name": "Z.csv", "line_no": 7 * i, "raw_line": line}
            for i, line in enumerate(EDGE_CASE_LINES)
        ],
    ],
    "stored_matrix": [
        {"history_key": "", "rec_2": "", "rec_3": "WR", "rec_24": "Email"},
        {"history_key": "Email🙂"},
    ],
    "prior_matrix": [
        {"history_key": "Email🙂"},
        {"history_key": "", "rec_22": "Email"},
    ],
}


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS[name], table.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, table]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


@pytest.fixture(scope="module")
def slow_steps(spark):
    """Record the caller names for each checkpoint or write whose plan has a slow operator."""
    callers = []

    def with_plan_check(method, get_df):
        def wrapper(self, *args, **kwargs):
            if SLOW_OPERATORS.search(get_physical_plan(get_df(self))):
                callers.append({frame.name for frame in traceback.extract_stack()})
            return method(self, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", with_plan_check(df_class.checkpoint, lambda df: df)
        )
        for name in ("parquet", "csv", "text"):
            write = getattr(DataFrameWriter, name)
            patch.setattr(
                DataFrameWriter, name, with_plan_check(write, lambda writer: writer._df)
            )
        yield callers


@pytest.fixture(scope="module")
def results(spark, data_dir, request, slow_steps):
    """Run the selected queries concurrently, since Spark planning dominates on small inputs."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.collect()

    sql_test = test_a_query_equals_its_sql_and_needs_no_slow_operator
    names = [
        item.callspec.id for item in request.session.items if item.function is sql_test
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_a_query_equals_its_sql_and_needs_no_slow_operator(results, data_dir, name):
    result_df, rows = results[name].result()
    expected = connect_duckdb(data_dir).execute(STATED_IN_SQL[name])
    assert result_df.columns == [column[0] for column in expected.description]
    assert_rows_equal(rows, expected.fetchall())
    assert not SLOW_OPERATORS.search(get_physical_plan(result_df))


def test_materialized_steps_avoid_slow_operators_except_label_normalization(
    results, slow_steps
):
    assert [callers for callers in slow_steps if "label_spellings" not in callers] == []


def test_pivot_ranking_matches_trained_model(spark, data_dir):
    model = connect_duckdb(data_dir).execute(STATED_IN_SQL["train_model"]).fetchall()
    rankings = [(level, prefix, json.loads(recs)) for level, prefix, recs in model]
    width = max(len(recs) for _, _, recs in rankings)
    padded = [(*key, *recs, *[None] * (width - len(recs))) for *key, recs in rankings]
    assert_rows_equal(QUERIES["pivot_ranking"](spark, data_dir), padded)


def test_feature_correlations_match_brute_force_kendall_tau(spark, data_dir):
    customers = (
        connect_duckdb(data_dir).execute(STATED_IN_SQL["customer_features"]).df()
    )
    expected = brute_force_kendall_tau(
        {name: customers[name] for name in sorted(customers.columns[1:])}
    )
    assert_rows_equal(QUERIES["feature_rank_correlation"](spark, data_dir), expected)


def test_histories_use_two_shuffles_with_partial_group_limits(
    spark, data_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(inputs.histories(spark, data_dir))
    assert plan.count("Exchange") == 2
    assert "row_number(), 1, Partial" in plan and "row_number(), 11, Partial" in plan
    assert "In(status" in plan.split("PushedFilters")[1]
    assert "service_ref" not in plan


def test_month_window_filter_is_pushed_down_to_scan(spark, data_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(QUERIES["filter_month_window"](spark, data_dir))
    assert "LessThan(installed_at,2017-07-01" in plan.split("PushedFilters")[1]
