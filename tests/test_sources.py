"""Tests that source files are read completely and in order. Malformed lines are synthetic test data."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import DEFAULT_ORDER, assert_same_rows, records, tuples
from tillhouse.operators.literals import literal_rows
from tillhouse.schemas import FILE_LINES_SCHEMA, ORDER_FIELDS
from tillhouse.sources import csv_records, queries, tables
from tillhouse.sources.csv_files import write_landing_files, read_lines, read_records
from tillhouse.storage.lake import Lake

HEADER = ",".join(ORDER_FIELDS)


def make_file_lines_df(spark, *lines):
    return literal_rows(
        spark,
        [("a.csv", line_no, line) for line_no, line in enumerate(lines, 1)],
        FILE_LINES_SCHEMA,
    )


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, settings):
    line_counts = {"10.csv": 3, "9.csv": 300, "B b+%.csv": 1, "a.csv": 700}
    expected = [
        (name, line_no, f"{name} {line_no}")
        for name in line_counts
        for line_no in range(1, line_counts[name] + 1)
    ]
    for name in line_counts:
        (tmp_path / name).write_text(
            "".join(f"{line}\r\n" for file, _, line in expected if file == name)
        )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    lines = read_lines(spark, str(tmp_path))

    # Simulate adding or removing executors, which would change the splits of later scans.
    settings({"spark.sql.files.maxPartitionBytes": 1_000_000})
    assert tuples(lines) == [
        (ingest_seq, *line) for ingest_seq, line in enumerate(expected, 1)
    ]


def test_chunked_landing_files_round_trip(spark, tmp_path):
    names = ["", "a.csv", "größe=1 +%20.csv", "_x/y.csv"]
    rows = [
        (name, line_no, f' "{line_no}",\r\\' * (line_no % 3))
        for name in names
        for line_no in range(1, 12)
    ]
    write_landing_files(
        literal_rows(spark, rows, FILE_LINES_SCHEMA).repartition(3),
        str(tmp_path),
        min_piece_lines=4,
    )
    assert len(list(tmp_path.rglob("part-*"))) == 3 * len(names)
    assert tuples(
        read_lines(spark, str(tmp_path), line_end="\n"), "file_name", "line_no", "line"
    ) == sorted(rows)


def test_every_line_is_either_parsed_or_malformed(spark, awkward_dir):
    lines = tables.order_csv_lines(spark, awkward_dir)
    combined_df = csv_records.text_records(lines).unionByName(
        csv_records.malformed_lines(lines), allowMissingColumns=True
    )
    assert tuples(combined_df, "file_name", "line_no") == tuples(
        lines.filter("line_no > 1"), "file_name", "line_no"
    )


def test_invalid_typed_records_retain_valid_fields_and_raw_line(spark):
    valid_line = "7,C1,P1,West,x,2,1e2,,a,b"
    bad_value_line = "W-7,C1,P1,West,x,2,NaN,5,a,b"
    truncated_line = "7,C1"
    result = csv_records.typed_records(
        make_file_lines_df(spark, HEADER, valid_line, bad_value_line, truncated_line)
    )
    assert set(
        tuples(result, "line_no", "order_id", "sales", "profit", "status", "raw_line")
    ) == {
        (2, 7, 100.0, None, "ok", None),
        (3, None, None, 5.0, "bad_value", bad_value_line),
        (4, None, None, None, "malformed", truncated_line),
    }


def test_branch_columns_resolve_to_first_matching_header(spark):
    result = csv_records.records_by_header(
        make_file_lines_df(spark, " Sales ,till,SALES,Region", '1,t,2,"a,b"', "1,t,2")
    )
    assert tuples(result.filter("fits"), "sales", "region", "order_id") == [
        ("1", "a,b", None)
    ]
    assert tuples(result.filter("NOT fits"), "line_no", "raw_line") == [(3, "1,t,2")]


def test_value_in_last_row_widens_inferred_type(spark):
    lines = make_file_lines_df(spark, "a,b,c,d", *["1,1,1,"] * 50, "1,1.5,NaN,")
    assert tuples(
        csv_records.infer_column_types(lines), "column_name", "inferred_type", "filled"
    ) == [
        ("a", "bigint", 51),
        ("b", "double", 51),
        ("c", "string", 51),
        ("d", "string", 0),
    ]


@pytest.mark.parametrize(
    ("query", "archive"),
    [
        (queries.scan_csv_typed, tables.order_csv_lines),
        (queries.branch_feed_consolidation, tables.branch_csv_lines),
    ],
)
def test_invalid_lines_are_quarantined_with_raw_text(
    spark, awkward_dir, tmp_path, monkeypatch, query, archive
):
    lake = Lake(spark, str(tmp_path))
    monkeypatch.setattr(Lake, "scratch", lambda session: lake)
    result = query(spark, awkward_dir)
    valid_df = result.filter("status = 'ok'") if "status" in result.columns else result
    invalid_df = (
        archive(spark, awkward_dir)
        .filter("line_no > 1")
        .join(valid_df, ["file_name", "line_no"], "left_anti")
    )
    quarantine_df = (
        lake.table("quarantine", "unfit_lines")
        .read()
        .selectExpr("file_name", "line_no", "raw_line AS line")
    )
    assert_same_rows(quarantine_df, invalid_df)


def test_read_raw_rejects_missing_columns(spark, tmp_path):
    records(spark, {}).drop("profit", "region").write.parquet(str(tmp_path / "raw"))
    with pytest.raises(ValueError, match="region, profit"):
        tables.read_raw(spark, str(tmp_path / "raw"))


def test_read_raw_casts_types_and_derives_ingest_seq_from_file_order(spark, tmp_path):
    for name, ids in {
        "b.parquet": [7, 3, 9],
        "a.parquet": [8, 1],
        "empty.parquet": [],
    }.items():
        rows = [
            {
                **DEFAULT_ORDER,
                "order_id": order_id,
                "sales": 5,
                "order_date": dt.date(2026, 1, 5),
            }
            for order_id in ids
        ]
        schema = pa.Table.from_pylist(
            [{**DEFAULT_ORDER, "sales": 5, "order_date": dt.date.min}]
        ).schema
        pq.write_table(
            pa.Table.from_pylist(rows, schema), tmp_path / name, row_group_size=2
        )
    raw_df = tables.read_raw(spark, str(tmp_path))
    assert raw_df.dtypes == records(spark).dtypes
    assert tuples(raw_df, "ingest_seq", "order_id") == list(
        enumerate([8, 1, 7, 3, 9], 1)
    )
    assert set(tuples(raw_df, "order_date", "sales")) == {("2026-01-05", 5.0)}


def test_landing_files_preserve_embedded_newlines(spark, tmp_path):
    lines = make_file_lines_df(spark, HEADER, '1,"a\nb"', "2,c\n3,d", "ÿ")
    write_landing_files(lines, str(tmp_path))
    assert tuples(
        read_lines(spark, str(tmp_path), "\n"), *FILE_LINES_SCHEMA.names
    ) == tuples(lines)


def test_quoted_multiline_records_are_preserved_across_splits(
    spark, tmp_path, settings
):
    values = [
        f'{i},"x""\n{"y" * i}\r\n\n""z"' if i % 3 else f"{i},plain" for i in range(60)
    ]
    (tmp_path / "a.csv").write_bytes('id,text\n1,"left open\n'.encode())
    (tmp_path / "b.csv").write_bytes(("\ufeff" + "\r\n".join(values) + "\r\n").encode())
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 300,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    actual = [
        line
        for _, line in tuples(read_records(spark, str(tmp_path)), "ingest_seq", "line")
    ]
    assert actual == ["id,text", '1,"left open', *values]


def test_file_is_parsed_with_schema_inferred_from_all_values(spark):
    df = csv_records.parse_inferred_table(
        make_file_lines_df(
            spark, " Id,Price,Day", "0017,1,2026-01-05", "-2, 2.5e0,", "3,cut"
        )
    )
    assert df.dtypes == [("id", "bigint"), ("price", "double"), ("day", "string")]
    assert tuples(df) == [(17, 1, "2026-01-05"), (-2, 2.5, None)]


def test_read_lines_fails_on_stale_line_counts(spark, tmp_path):
    (tmp_path / "a.csv").write_text("line\n" * 500)
    lines = read_lines(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text("x\n" * 1250)
    with pytest.raises(Exception, match="changed after their lines were counted"):
        lines.collect()
