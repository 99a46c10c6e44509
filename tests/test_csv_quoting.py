"""Test bare quotes and quoted line breaks against Python's CSV reader. The malformed records are synthetic."""

import csv
import io
import random

import pytest

from tests.support import tuples
from tillhouse import cli
from tillhouse.plans.csv_build import (
    cast_and_number_orders,
    read_csv_orders,
    sub_categories_by_layer,
)
from tillhouse.schemas import ORDER_FIELDS
from tillhouse.sources import csv_spans
from tillhouse.storage.lake import Lake

HEADER = ",".join(ORDER_FIELDS)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def land(tmp_path, settings, monkeypatch):
    """Force small input splits and blocks, and provide a function that writes CSV files and returns their directory."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    monkeypatch.setattr(csv_spans, "BLOCK_LINES", 5)

    def write_csv_files(*files: list[str]) -> str:
        (tmp_path / "landing").mkdir()
        for index, records in enumerate(files):
            bom, newline = [("\ufeff", "\r\n"), ("", "\n")][index % 2]
            (tmp_path / "landing" / f"{index}.csv").write_bytes(
                (bom + newline.join([HEADER, *records, ""])).encode()
            )
        return str(tmp_path / "landing")

    return write_csv_files


def order(number: int, sub_category: str = "Hoses", product: str = "P1") -> str:
    return f"{number},C1,{product},West,2026-01-05,1,10,1,Garden,{sub_category}"


@pytest.mark.parametrize("by_position", [False, True])
def test_random_quoting_matches_python_csv_reader(lake, land, by_position):
    rng = random.Random(by_position)

    def generate_field() -> str:
        value = "".join(
            rng.choices(
                ['"', '"', ",", "\n", "\r\n", "a", "é", " "],
                k=rng.choice([0, 1, 2, 2, 3, 12]),
            )
        )
        should_quote = (
            value.startswith('"') or set(value) & set(",\n") or rng.random() < 0.1
        )
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    files = [
        [",".join(generate_field() for _ in ORDER_FIELDS) for _ in range(150)]
        for _ in range(2)
    ]
    expected = [
        [value or None for value in next(csv.reader(io.StringIO(record)))]
        for file in files
        for record in file
    ]
    orders_df = read_csv_orders(
        land(*files), lake, by_position, multiline=True
    ).orderBy("ingest_seq")
    assert list(map(list, orders_df.select(*ORDER_FIELDS).collect())) == expected
    assert lake.table("quarantine", "malformed_lines").read().isEmpty()


def test_bare_quotes_do_not_drop_records(lake, land):
    records = [
        order(1, '27" monitor'),
        *map(order, range(2, 99)),
        order(99, '"two\nlines"'),
        order(100, '5"x7""'),
    ]
    rows = tuples(
        cast_and_number_orders(
            read_csv_orders(land(records, [order(7)]), lake, multiline=True)
        )
    )
    assert [row[:2] for row in rows] == [
        *((seq, seq) for seq in range(1, 101)),
        (101, 7),
    ]
    assert [row[-1] for row in rows if row[-1] != "Hoses"] == [
        '27" monitor',
        "two\nlines",
        '5"x7""',
    ]


def test_unclosed_quote_quarantines_only_the_affected_line(lake, land):
    first_file = [
        order(1, '"open'),
        *map(order, range(2, 20)),
        order(20, '"two\nlines"'),
        order(21, '"open'),
        order(22),
    ]
    orders_df = read_csv_orders(
        land(first_file, [order(23), order(24, 'closes nothing"')]),
        lake,
        multiline=True,
    )
    assert sorted(int(order_id) for order_id, in tuples(orders_df, "order_id")) == [
        *range(2, 21),
        22,
        23,
        24,
    ]
    quarantined_df = lake.table("quarantine", "malformed_lines").read()
    assert tuples(quarantined_df) == [
        ("0.csv", 2, order(1, '"open')),
        ("0.csv", 23, order(21, '"open')),
    ]


@pytest.mark.parametrize(
    ("option", "records"), [("--multiline", [1, 2]), ("--bare-quotes", [2])]
)
def test_cli_builds_star_schema_from_files_with_bare_quotes(
    lake, land, option, records
):
    input_dir = land(
        [order(1, 'Screens 27"'), order(2, '"A\nB"', "P2")], [order(1, 'Screens 27"')]
    )
    build_args = [
        "build",
        "--input",
        input_dir,
        "--input-format",
        "csv",
        "--output",
        lake.root,
        "--min-orders",
        "1",
    ]
    assert cli.main([*build_args, option]) == 0
    report = tuples(
        sub_categories_by_layer(*lake.read_tables(["dim_product"]).values())
    )
    assert (
        report[-1] == ('Screens 27"', 2, 1, 10, 1)
        and [row[1] for row in report] == records
    )
