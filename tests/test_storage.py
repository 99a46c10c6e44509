"""Tests for table storage: round trips, reruns and recovery from interrupted writes."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.types import LongType, StringType

from tests.awkward_data import EDGE_CASE_LABELS, EDGE_CASE_MULTILINE
from tests.support import assert_same_rows, tuples
from tillhouse.operators.literals import literal_rows
from tillhouse.schemas import build_schema
from tillhouse.storage import workspace
from tillhouse.storage.batches import AppendTable, BatchLog, KeyedTable
from tillhouse.storage.releases import ReleaseStore
from tillhouse.storage.tables import Table

KEY_VALUE_SCHEMA = build_schema(key=StringType(), value=LongType())
JANUARY = dt.date(2026, 1, 1)
FEBRUARY = dt.date(2026, 2, 1)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_edge_case_values_round_trip(spark, tmp_path, file_format):
    timestamp = dt.datetime(2026, 4, 1, 1, 2, 3, 456789, tzinfo=dt.UTC)
    strings = [
        text
        for text in [
            *EDGE_CASE_LABELS,
            *EDGE_CASE_MULTILINE,
            "\\",
            '\\"',
            '""',
            "\r",
            "end\n",
            "\x00",
        ]
        if text != ""
    ]
    df = literal_rows(
        spark,
        [
            (text, index / 7, Decimal("-0.10"), JANUARY, timestamp, text)
            for index, text in enumerate(strings)
        ],
        "first string, number double, money decimal(18,2), day date, moment timestamp, last string",
    )
    assert tuples(Table(spark, str(tmp_path), file_format).write(df)) == tuples(df)


def test_csv_output_has_header_and_doubled_quotes(spark, tmp_path):
    Table(spark, str(tmp_path), "csv").write(
        literal_rows(spark, [('6" nails, \\', 1)], KEY_VALUE_SCHEMA)
    )
    (part_file,) = tmp_path.glob("part-*")
    assert part_file.read_text() == 'key,value\n"6"" nails, \\",1\n'


def test_write_overwrites_existing_table(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.write(spark.range(100))
    assert table.write(spark.range(2)).count() == 2


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).write(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_partition_overwrite_clears_target_partitions_without_new_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    schema = "value int, month date"
    table.write(
        literal_rows(spark, [(1, JANUARY), (2, FEBRUARY), (3, None)], schema),
        partition_by=["month"],
    )
    table.replace_dates(
        literal_rows(spark, [(4, JANUARY)], schema), "month", [JANUARY, None]
    )
    assert tuples(table.read(schema)) == [(2, FEBRUARY), (4, JANUARY)]
    with pytest.raises(ValueError, match="outside"):
        table.replace_dates(
            literal_rows(spark, [(5, FEBRUARY)], schema), "month", [JANUARY]
        )


def test_release_is_invisible_until_committed_and_hides_older_tables(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path))
    for row_count, table_names in enumerate(
        [["kept", "dropped"], ["kept"], ["kept"]], start=1
    ):
        previous = releases.live()
        staged = releases.stage(f"load-{row_count}")
        for name in table_names:
            staged.write(name, spark.range(row_count))
        assert releases.live() == previous
        assert previous is None or previous.read("kept").count() == row_count - 1
        releases.commit(staged)
    assert releases.live().read("kept").count() == 3
    with pytest.raises(LookupError):
        releases.live().read("dropped")


def test_stage_rejects_path_traversal_in_load_id(spark, tmp_path):
    with pytest.raises(ValueError, match="load id"):
        ReleaseStore(spark, str(tmp_path)).stage("../elsewhere")


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    table = AppendTable(log, "pairs", KEY_VALUE_SCHEMA)

    def fail_after_write(batch_id):
        table.write(literal_rows(spark, [("lost", 0)], KEY_VALUE_SCHEMA), batch_id)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        log.apply(fail_after_write)
    assert table.read().isEmpty()
    outcomes = [
        log.apply(
            lambda batch_id: table.write(
                literal_rows(spark, [("a", 1)], KEY_VALUE_SCHEMA), batch_id
            ),
            0,
        )
        for _ in range(2)
    ]
    assert outcomes == [True, False]
    assert tuples(table.read()) == [("a", 1)]


def test_keyed_table_returns_latest_row_per_key_across_compaction(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    table = KeyedTable(log, "pairs", KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    expected = {}
    for value, keys in enumerate(
        [["a", "b", None], ["a"], [None, "c"], ["a", "c"], [], ["b"], ["d"]]
    ):
        df = literal_rows(spark, [(key, value) for key in keys], KEY_VALUE_SCHEMA)
        log.apply(lambda batch_id, df=df: table.upsert(df, batch_id))
        expected |= dict.fromkeys(keys, value)
        assert_same_rows(
            table.read(), literal_rows(spark, expected.items(), KEY_VALUE_SCHEMA)
        )
    keys_df = literal_rows(spark, [(None,), ("b",), ("unknown",)], "key string")
    assert tuples(table.matching(keys_df)) == [("b", 5), (None, 2)]


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
