import random
from datetime import datetime

import pytest
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from nextoffer.plans.preparation import ingest_export
from nextoffer.sources.export_archive import audit_archive, unpack_archive
from nextoffer.sources.export_files import read_export
from nextoffer.sources.export_format import ExportFormat
from tests.support import (
    assert_rows_equal,
    create_df,
    report,
    measure_rows_read,
    write_export_file,
)

ARCHIVE_SCHEMA = "file_name string, line_no long, raw_line binary"

# Synthetic test data, intentionally malformed.
MALFORMED_LINES = [
    "1;10;Domínio;Ativo;3,70;Anual;2017-03-09 14:05:00;007;;2018-01-08;;2017-03-09",
    '2;11;"a;""b""";Ativo;"1,5";;;"NA";;;;',
    "",
    "3;12;PABX Virtual ",
    "4;13;Email;Ativo;1;;;;;;;;",
    '5;14;"unclosed;Ativo',
    '6;15;in"side',
    '7;16;"closed"early',
    "x;17;NULL;;isento;;2017-02-30",
]


def test_ingest_pads_short_lines_and_rejects_malformed_lines(spark, tmp_path):
    write_export_file(tmp_path / "in" / "a+b c.csv", MALFORMED_LINES)
    records = ingest_export(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    assert_rows_equal(
        records.select(
            "record_no", "customer_id", "item", "price", "installed_at", "service_ref"
        ),
        [
            (1, 1, "Domínio", 3.7, datetime(2017, 3, 9, 14, 5), "007"),
            (2, 2, 'a;"b"', 1.5, None, None),
            (3, 3, "PABX Virtual ", None, None, None),
            (4, None, None, None, None, None),
        ],
    )
    reasons = {4: "too_long", 5: "bad_quotes", 6: "bad_quotes", 7: "bad_quotes"}
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / "rejected_lines")),
        [
            ("a+b c.csv", reason, MALFORMED_LINES[index])
            for index, reason in reasons.items()
        ],
    )
    assert report(tmp_path / "out", "rejected_lines") == {
        "too_long": 1,
        "bad_quotes": 3,
    }
    parse_error_counts = report(tmp_path / "out", "unreadable_values")
    nonzero_counts = {
        name: count for name, count in parse_error_counts.items() if count
    }
    assert nonzero_counts == {"customer_id": 1, "price": 1, "installed_at": 1}


def test_first_line_is_always_treated_as_header(spark, tmp_path):
    headers = {"empty": "", "broken": '"', "record": "9;9"}
    for name, header in headers.items():
        (tmp_path / name).write_text(f"{header}\n1;2\n")
    (tmp_path / "header_only").write_text("9;9\n")
    export = read_export(spark, str(tmp_path))
    records = export.numbered_records().select("file_name", "record_no", "customer_id")
    assert_rows_equal(records, [(name, 1, 1) for name in headers])
    assert export.rejected().isEmpty()


def test_record_order_is_preserved_across_input_splits(
    spark, tmp_path, configure, nothing_broadcast
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    rng, expected = random.Random(2), []
    for name in ("a.csv", "b.csv"):
        lines = [rng.choice([f"{i};1;Email", f"{i};2", "", '"']) for i in range(900)]
        write_export_file(tmp_path / name, lines)
        valid_ids = [int(line.split(";")[0]) for line in lines if ";" in line]
        expected += [
            (name, record_no, customer_id)
            for record_no, customer_id in enumerate(valid_ids, start=1)
        ]
    records = read_export(spark, str(tmp_path)).numbered_records()
    assert_rows_equal(records.select("file_name", "record_no", "customer_id"), expected)


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    long_text = 'ação; "x" ' * 30_000
    write_export_file(
        tmp_path / "a.csv", [';;;;;;;"' + long_text.replace('"', '""') + '"']
    )
    assert read_export(spark, str(tmp_path)).records().first().service_ref == long_text


def test_read_export_supports_custom_format(spark, tmp_path):
    fields = (StructField("name", StringType()), StructField("at", TimestampNTZType()))
    export_format = ExportFormat(fields, "|", "UTF-8", "\r\n", ("-",), "dd/MM/yyyy")
    (tmp_path / "a.txt").write_bytes('name|at\r\n"€|NA"|09/03/2017\r\n-|-\r\n'.encode())
    records = (
        read_export(spark, str(tmp_path), export_format).records().select("name", "at")
    )
    assert_rows_equal(records, [("€|NA", datetime(2017, 3, 9)), (None, None)])


def test_unpacked_archive_volumes_are_read_as_one_file(spark, tmp_path):
    name = "_a b%:ç.csv"
    lines = ["header", *[f"{i};1;Anúncios" for i in range(1, 10)]]
    rows = [
        (name, 10**9 * i - 5, line.encode("latin-1")) for i, line in enumerate(lines)
    ]
    unpacked_dir = unpack_archive(
        create_df(spark, rows[::-1], ARCHIVE_SCHEMA), str(tmp_path / "files"), 4
    )

    volumes = sorted(tmp_path.glob("files/*/*/*.txt"))
    assert len(volumes) == 3
    assert (
        "".join(volume.read_text("latin-1") for volume in volumes).splitlines() == lines
    )
    records = read_export(spark, unpacked_dir).numbered_records()
    assert_rows_equal(
        records.select("file_name", "record_no", "customer_id", "item"),
        [(name, i, i, "Anúncios") for i in range(1, 10)],
    )


def test_line_number_gaps_do_not_skew_volume_sizes(spark, tmp_path):
    rows = [("long", line_no, b"x") for line_no in [*range(11), 10**15]] + [
        ("short", 0, b"x")
    ]
    unpack_archive(create_df(spark, rows, ARCHIVE_SCHEMA), str(tmp_path / "files"), 4)
    sizes = [
        len(volume.read_text().splitlines())
        for volume in sorted(tmp_path.glob("files/*/*/*.txt"))
    ]
    assert sizes == [4, 4, 4, 1]


def test_ingest_identifies_files_by_relative_path_and_reports_hidden_files(
    spark, tmp_path
):
    input_dir = tmp_path / "in put"
    files = {
        "2016/x.csv": ["1;9", "2;9"],
        "2017/x.csv": ["3;9"],
        "2017/_late.csv": [],
        ".x": [],
    }
    for name, lines in files.items():
        write_export_file(input_dir / name, lines)
    records = ingest_export(spark, str(input_dir), str(tmp_path))
    expected = [("2016/x.csv", 1, 1), ("2016/x.csv", 2, 2), ("2017/x.csv", 1, 3)]
    assert_rows_equal(records.select("file_name", "record_no", "customer_id"), expected)
    assert report(tmp_path, "hidden_files") == {"not_loaded": [".x", "2017/_late.csv"]}


@pytest.mark.parametrize("by_header", [False, True])
def test_ingest_handles_mixed_line_endings_and_reports_header_mismatches(
    spark, tmp_path, by_header
):
    files = {
        "usual": b'customer_id;subscription_id;monthly_price\n1;2;"3,5"\n',
        "swapped": b'subscription_id;customer_id;"monthly_price"\r\n1;2;"3,5"\r\n\r\n',
        "short": b"customer_id;note\r\n1;2\r\n1;2;3\r\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    export_format = ExportFormat.with_columns(
        ["customer_id", "subscription_id", "price"], by_header=by_header
    )
    records = ingest_export(spark, str(tmp_path / "in"), str(tmp_path), export_format)

    by_name = [("swapped", 1, 2, 1, 3.5), ("short", 1, 1, None, None)]
    by_position = [
        ("swapped", 1, 1, 2, 3.5),
        ("short", 1, 1, 2, None),
        ("short", 2, 1, 2, 3.0),
    ]
    assert_rows_equal(
        records, [("usual", 1, 1, 2, 3.5), *(by_name if by_header else by_position)]
    )
    assert report(tmp_path, "rejected_lines") == {
        "bad_quotes": 0,
        "too_long": int(by_header),
    }
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "header_differences")),
        [
            ("swapped", [], [], ["customer_id", "subscription_id"]),
            ("short", ["subscription_id", "price"], ["note"], []),
        ],
    )


def test_ingest_by_header_scans_input_at_most_five_times(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("customer_id;item\n" + "1;Email\n" * 999)
    paths = (str(tmp_path / "in"), str(tmp_path / "out"))
    export_format = ExportFormat(by_header=True)
    assert (
        0
        < measure_rows_read(spark, lambda: ingest_export(spark, *paths, export_format))
        <= 5 * 1000
    )


def test_ingest_by_header_handles_malformed_files_across_input_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "40")
    # Synthetic test data, intentionally malformed.
    files = {
        "gaps": "price;customer_id\n"
        + "\n" * 90
        + "x;1\nx;1\n"
        + '"\n' * 50
        + ";\n2;y\n",
        "header_only": "customer_id;price\n",
        "no_lines": "",
        "empty_header": "\n1\n1;2\n",
        "broken_header": '"\n1\n',
        "record_first": "9;9\n1;2\n",
        "file_name=long/volume=0/part": "price;customer_id\r\n1;2\r\n",
        "file_name=long/volume=1/part": "3;4\r\n",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content.encode())
    columns = ["customer_id", "price"]
    export_format = ExportFormat.with_columns(columns, by_header=True)

    assert_rows_equal(
        ingest_export(spark, str(tmp_path / "in"), str(tmp_path), export_format),
        [
            ("gaps", 1, 1, None),
            ("gaps", 2, 1, None),
            ("gaps", 3, None, None),
            ("gaps", 4, None, 2.0),
            ("empty_header", 1, None, None),
            ("record_first", 1, None, None),
            ("long", 1, 2, 1.0),
            ("long", 2, 4, 3.0),
        ],
    )
    assert report(tmp_path, "unreadable_values") == {"customer_id": 1, "price": 2}
    assert report(tmp_path, "rejected_lines") == {"bad_quotes": 50, "too_long": 2}
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "header_differences")),
        [
            ("gaps", [], [], columns),
            ("long", [], [], columns),
            ("empty_header", columns, [""], []),
            ("broken_header", columns, [], []),
            ("record_first", columns, [], []),
        ],
    )


def test_empty_directory_reports_no_parse_errors(spark, tmp_path):
    (tmp_path / "in").mkdir()
    export_format = ExportFormat(by_header=True)
    assert (
        ingest_export(
            spark, str(tmp_path / "in"), str(tmp_path), export_format
        ).collect()
        == []
    )
    assert report(tmp_path, "unreadable_values") == dict.fromkeys(
        export_format.names, 0
    )


def test_empty_directory_returns_no_records(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert ingest_export(spark, str(tmp_path / "in"), str(tmp_path)).collect() == []
    assert report(tmp_path, "header_differences") == {"files": 0}


def test_audit_archive_counts_each_line_once(spark):
    rows = [
        ("a", i, line.encode("latin-1"))
        for i, line in enumerate(["x", *MALFORMED_LINES])
    ]
    audit = audit_archive(create_df(spark, [*rows, ("b", 5, b"")], ARCHIVE_SCHEMA))
    assert_rows_equal(audit, [("a", 9, 1, 3, 1, 2, 2, 1), ("b", 0, 0, 0, 0, 0, 0, 0)])
