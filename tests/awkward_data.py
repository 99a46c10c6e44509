"""Generate a small synthetic dataset of edge cases for the tests.

The order, customer and product ids each have a hot key covering a third of the rows. Strings include
quotes, line breaks and non-BMP characters, amounts include rounding ties and extreme values, and
update sequence numbers are out of order relative to the batch dates.
"""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse import schemas

TABLE_SCHEMAS = {
    "order_records": schemas.ORDER_RECORDS_SCHEMA,
    "order_feed": schemas.ORDER_FEED_SCHEMA,
    "order_updates": schemas.ORDER_UPDATES_SCHEMA,
    "order_csv_lines": schemas.FILE_LINES_SCHEMA,
    "branch_csv_lines": schemas.FILE_LINES_SCHEMA,
}

EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "west",
    "West ",
    "Île",
    "île",
    "～",
    "\U0001f600",
    "NA",
    "null",
    "#1",
]
EDGE_CASE_LABELS += ['a"b', "a,b", "a\\"]
EDGE_CASE_MULTILINE = ["two\nlines", "cr\r\nlf", '"' + "x," * 3000]
EDGE_CASE_DATES = [
    None,
    "",
    "2025-02-30",
    "2025-1-05",
    " 2025-01-05",
    "2025-01-05\n",
    "2025-01-05T00",
]
EDGE_CASE_DATES += ["0000-01-01", "2024-02-29"]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -40.0,
    500.0,
    500.01,
    1000.0,
    1000.01,
]
EDGE_CASE_AMOUNTS += [1.15, 1.005, 0.125]
EDGE_CASE_QUANTITIES = [None, math.nan, 0.0, -1.0, 0.5, 1.5, 2.5, 1e16]
EDGE_CASE_NUMBER_STRINGS = [
    "",
    " 12.50 ",
    "+5",
    ".5",
    "5.",
    "1e2",
    "1e999",
    "12d",
    "1_000",
    "0x10",
    "NaN",
]
EDGE_CASE_NUMBER_STRINGS += ["1,250.00", "\t7", "٣", "-"]
EDGE_CASE_ID_STRINGS = [
    "",
    "0017",
    "17",
    "17 ",
    "+17",
    "W-17",
    "9223372036854775807",
    "9223372036854775808",
    "1.0",
]
MALFORMED_LINES = [
    None,
    "",
    " ",
    "-- page break --",
    '1,"open',
    ",,,,,,,,,",
    ",,,,,,,,,,",
]
MALFORMED_LINES += ['a"b,,,,,,,,,', '"a"b,,,,,,,,,']
FILE_NAMES = [
    "a.csv",
    "B.csv",
    "a b+c%20.csv",
    "größe=1.csv",
    "_x/y.csv",
    "10.csv",
    "9.csv",
]


def write_empty_tables(output_dir: Path) -> None:
    """Write every raw table with its schema and no rows."""
    for name in TABLE_SCHEMAS:
        _write_table(output_dir, name, [])


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write every raw table, with enough orders to pass the data quality checks."""
    rng = random.Random(seed)
    order_records = [
        {"ingest_seq": seq, **_generate_order(rng)}
        for seq in rng.sample(range(-50, 10**6), 2400)
    ]
    _write_table(output_dir, "order_records", order_records)
    _write_table(
        output_dir,
        "order_feed",
        [
            {"ingest_seq": seq, **_generate_text_order(rng)}
            for seq in rng.sample(range(10**6), 2400)
        ],
    )
    updates = [_generate_message(rng, seq) for seq in rng.sample(range(10**6), 900)]
    _write_table(output_dir, "order_updates", updates + rng.choices(updates, k=60))
    _write_table(
        output_dir,
        "order_csv_lines",
        _generate_csv_lines(rng, dict.fromkeys(FILE_NAMES, schemas.ORDER_FIELDS), 400),
    )

    fields = schemas.ORDER_FIELDS
    edge_case_headers = [
        (" Sales ", "till", "SALES", "", "region"),
        ("order_id",),
        ('bad"header', "x"),
        (),
    ]
    branch_lines = _generate_csv_lines(
        rng,
        dict(zip(FILE_NAMES, [fields, fields[::-1], *edge_case_headers, fields])),
        30,
    )
    _write_table(
        output_dir,
        "branch_csv_lines",
        [*branch_lines, {"file_name": "bare.csv", "line_no": 1, "line": "a,b"}],
    )


def _generate_order(rng: random.Random, multiline: bool = True) -> dict:
    def maybe_edge_case(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    def maybe_hot_key(hot_key, other_key):
        return hot_key if rng.random() < 1 / 3 else other_key

    labels = EDGE_CASE_LABELS + (EDGE_CASE_MULTILINE if multiline else [])
    customer = rng.randrange(150)
    product = customer % 8 * 5 + rng.randrange(6)
    sales = rng.choice([99.99, 750.0, round(rng.uniform(1, 2000), 2)])
    order_date = dt.date(2024, 11, 1) + dt.timedelta(
        days=rng.choice([rng.randrange(40), rng.randrange(100, 500)])
    )
    return {
        "order_id": maybe_edge_case(
            maybe_hot_key(0, rng.randrange(6000)), [None, -1, 2**63 - 1]
        ),
        "customer_id": maybe_edge_case(
            maybe_hot_key("walk-in", f"C{customer}"), labels
        ),
        "product_id": maybe_edge_case(maybe_hot_key("best", f"P{product}"), labels),
        "region": maybe_edge_case(rng.choice(["West", "East", "North"]), labels),
        "order_date": maybe_edge_case(
            str(order_date),
            [date for date in EDGE_CASE_DATES if multiline or "\n" not in (date or "")],
        ),
        "quantity": maybe_edge_case(
            float(rng.randint(1, 2)),
            EDGE_CASE_QUANTITIES if sales == 750 else EDGE_CASE_QUANTITIES[:-1],
        ),
        "sales": maybe_edge_case(sales, EDGE_CASE_AMOUNTS),
        "profit": maybe_edge_case(
            round(sales * rng.uniform(0.1, 0.2), 2), EDGE_CASE_AMOUNTS
        ),
        "category": maybe_edge_case(rng.choice(["Garden", "Kitchen"]), labels),
        "sub_category": maybe_edge_case(rng.choice(["Hoses", "Jars, Tins"]), labels),
    }


def _generate_text_order(rng: random.Random, multiline: bool = True) -> dict:
    order = {
        name: None if value is None else str(value)
        for name, value in _generate_order(rng, multiline).items()
    }
    for name, edge_cases in [
        ("order_id", EDGE_CASE_ID_STRINGS),
        *((measure, EDGE_CASE_NUMBER_STRINGS) for measure in schemas.MEASURES),
    ]:
        if rng.random() < 0.05:
            order[name] = rng.choice(edge_cases)
    return order


def _generate_message(rng: random.Random, seq: int) -> dict:
    batch_start = dt.datetime(
        2026, 4, rng.choices([1, 2, 4, 5, 9], [10, 10, 1, 10, 10])[0], tzinfo=dt.UTC
    )
    sent_at = batch_start + dt.timedelta(
        microseconds=rng.randrange(-3 * 86_400 * 10**6, 86_400 * 10**6)
    )
    order = _generate_order(rng) | (
        {"order_id": rng.randrange(150)} if rng.random() < 0.4 else {}
    )
    if rng.random() < 0.03:
        order["product_id"] = f"new-{rng.randrange(9)}"
    return {
        "update_seq": seq,
        "batch_date": batch_start.date(),
        "sent_at": rng.choice([sent_at] * 9 + [None]),
        **order,
    }


def _generate_csv_lines(
    rng: random.Random, headers: dict[str, tuple], length: int
) -> list[dict]:
    def format_csv_field(value: str | None) -> str:
        value = value or ""
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set('",') or rng.random() < 0.1
            else value
        )

    rows = []
    for file_name, header in headers.items():
        lines = [",".join(header)]
        for _ in range(length):
            order = _generate_text_order(rng, multiline=False)
            line = ",".join(
                format_csv_field(order.get(column.strip().lower(), "7"))
                for column in header
            )
            lines.append(
                rng.choice([*MALFORMED_LINES, lines[0]])
                if rng.random() < 0.05
                else line
            )
        rows += [
            {"file_name": file_name, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 1)
        ]
    # Simulate missing data by dropping the last file's header and about 1% of the other lines.
    rows = [
        row
        for row in rows
        if rng.random() > 0.01 and (row["file_name"], row["line_no"]) != (file_name, 1)
    ]
    return rng.sample(rows, len(rows))


def _write_table(output_dir: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])),
        output_dir / f"{name}.parquet",
    )
