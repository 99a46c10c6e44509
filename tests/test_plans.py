"""End-to-end build tests covering reruns, quality gate failures, restarts, publishing and the CLI."""

import csv
import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.steady_shop import generate_uniform_orders
from tests.support import assert_same_rows, records, tuples
from tillhouse import cli
from tillhouse.analytics.kpis import kpi_dashboard
from tillhouse.model.silver import to_silver
from tillhouse.plans import erasure, publishing
from tillhouse.plans.star_build import FACT_AND_KPIS, StarBuild, star_tables
from tillhouse.quality.gates import Gates
from tillhouse.quality.totals import ReconciliationError, reconcile_layers
from tillhouse.schemas import CSV_BRONZE_SCHEMA, ORDER_FIELDS
from tillhouse.storage.lake import Lake
from tillhouse.storage.tables import Table


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def list_data_files(directory: str) -> set[Path]:
    """Return all part files. Spark names each new file uniquely, so an unchanged set means nothing was rewritten."""
    return set(Path(directory).rglob("part-*"))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_build_writes_eight_tables_and_rerun_overwrites_them(
    spark, tmp_path, file_format
):
    lake = Lake(spark, str(tmp_path), file_format)
    StarBuild(generate_uniform_orders(spark, 3000, customers=900), lake).run()
    result = StarBuild(generate_uniform_orders(spark), lake).run()
    assert dict(tuples(result.inventory(), "table_name", "row_count")) == {
        "retail_sales": 1500,
        "cleaned_sales": 1500,
        "dim_customer": 250,
        "dim_product": 64,
        "dim_region": 3,
        "dim_date": 50,
        "fact_sales": 1500,
        "kpi_dashboard": 3,
    }
    assert lake.gold.live().read("dim_customer").count() == 250
    assert result.bronze.select("ingestion_ts").distinct().count() == 1


@pytest.mark.parametrize(
    ("orders", "sales", "failed"),
    [(999, 1.0, "min_rows"), (1000, 0.0, "positive_total")],
)
def test_failed_gate_is_reported_and_leaves_live_gold_unchanged(
    spark, lake, caplog, orders, sales, failed
):
    StarBuild(generate_uniform_orders(spark), lake, FACT_AND_KPIS).run()
    live_release = lake.gold.live()
    gold_files = list_data_files(lake.gold.root)

    result = StarBuild(
        generate_uniform_orders(spark, orders).withColumn("sales", lit(sales)),
        lake,
        FACT_AND_KPIS,
    ).run()
    assert [gate.check_name for gate in result.gates if not gate.passed] == [failed]
    assert f"{failed} failed" in caplog.text
    assert (lake.gold.live(), list_data_files(lake.gold.root)) == (
        live_release,
        gold_files,
    )
    assert live_release.read("fact_sales").count() == 1500
    assert not live_release.has("dim_customer")


def test_restart_reuses_completed_tables_and_rebuilds_partially_written_table(
    spark, lake
):
    raw = generate_uniform_orders(spark)

    def build_failing_kpis(silver):
        return kpi_dashboard(silver).withColumn(
            "region", raise_error(col("region")).cast("string")
        )

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        StarBuild(
            raw,
            lake,
            {**FACT_AND_KPIS, "kpi_dashboard": build_failing_kpis},
            load_id="monday",
        ).run()
    assert lake.gold.live() is None
    files_after_failure = list_data_files(lake.root)

    result = StarBuild(raw, lake, load_id="monday").run()
    assert files_after_failure < list_data_files(lake.root)
    assert_same_rows(
        lake.gold.live().read("kpi_dashboard"), kpi_dashboard(to_silver(raw))
    )
    assert len(result.gold) == 6

    files_after_restart = list_data_files(lake.root)
    StarBuild(raw, lake, load_id="monday").run()
    assert (lake.gold.live().number, list_data_files(lake.root)) == (
        0,
        files_after_restart,
    )


def test_publish_overwrites_managed_tables_and_preserves_column_types(spark, tmp_path):
    for row_count in (40, 20):
        raw_path = str(tmp_path / f"raw-{row_count}")
        location = str(tmp_path / "it's here")
        generate_uniform_orders(spark, row_count).write.parquet(raw_path)
        assert (
            cli.main(
                [
                    "publish",
                    "--input",
                    raw_path,
                    "--database",
                    "shop_test",
                    "--location",
                    location,
                ]
            )
            == 0
        )
    table_types = {
        table.name: table.tableType for table in spark.catalog.listTables("shop_test")
    }
    assert table_types == dict.fromkeys(
        ["retail_sales", "silver_sales", "fact_sales", "kpi_dashboard"], "MANAGED"
    )
    published = spark.table("shop_test.fact_sales")
    assert published.count() == 20
    assert {("order_date", "date"), ("revenue", "decimal(18,2)")} <= set(
        published.dtypes
    )


def test_views_track_live_release_and_are_unchanged_after_failed_gate(
    spark, lake, tmp_path
):
    for order_count, expected_count in [
        (1200, 1200),
        (1100, 1100),
        (5, 1100),
        (1000, 1000),
    ]:
        raw_path = str(tmp_path / f"raw-{order_count}")
        generate_uniform_orders(spark, order_count).write.parquet(raw_path)
        cli.main(
            [
                "build",
                "--input",
                raw_path,
                "--output",
                lake.root,
                "--no-dimensions",
                "--database",
                "live_test",
            ]
        )
        assert spark.table("live_test.fact_sales").count() == expected_count


def test_export_writes_one_sorted_standard_csv_file_per_table(spark, tmp_path):
    regions = ["b", ' a "x", é ', None, "B"]
    silver = to_silver(
        records(
            spark, *({"region": region, "sales": 26_491_731.07} for region in regions)
        )
    )
    gold = {name: build(silver) for name, build in star_tables().items()}
    for _ in range(2):
        publishing.export_small_tables(spark, gold, str(tmp_path))

    assert sorted(path.stem for path in tmp_path.rglob("*.csv")) == [
        "dim_date",
        "dim_region",
        "kpi_dashboard",
    ]
    with open(
        tmp_path / "kpi_dashboard" / "kpi_dashboard.csv", encoding="utf-8", newline=""
    ) as file:
        header, *rows = csv.reader(file)
    assert header == ["region", "total_sales", "avg_profit", "unique_customers"]
    assert rows == [
        [region, "26491731.07", "10.0", "1"] for region in [' a "x", é ', "B", "b"]
    ]


def test_csv_export_handles_large_tables(spark, tmp_path):
    exported = publishing.export_csv_file(
        spark.range(1_000_001), str(tmp_path), "numbers", ["id"]
    )
    assert exported.filter("position = id + 1").count() == 1_000_001


def test_reconciliation_fails_when_dashboard_is_missing_sales(spark):
    bronze = records(spark, {}, {"region": "East"}, {"order_id": 1}, {"region": None})
    silver = to_silver(bronze)
    assert ("duplicates", 1, 100) in tuples(
        reconcile_layers(bronze, silver, kpi_dashboard(silver))
    )
    with pytest.raises(ReconciliationError, match="dashboard"):
        reconcile_layers(
            bronze, silver, kpi_dashboard(silver).filter("region = 'West'")
        )


def test_cli_build_reads_csv_in_filename_order_and_maps_columns_by_header(
    spark, lake, tmp_path
):
    landing = tmp_path / "landing"
    landing.mkdir()
    header = ",".join(ORDER_FIELDS)
    # The last line of the first file is intentionally truncated.
    (landing / "1.csv").write_text(
        f"{header}\n1,C1,P1,West,05/01/2026,2,600,6,a,b\n2,C1\n"
    )
    second_csv = "\ufeffregion,order_id,customer_id,sales,profit\r\nEast,1,C1,900,9\r\nWest,3,C2,50,2\r\n"
    (landing / "2.csv").write_text(second_csv, encoding="utf-8")
    build_args = [
        "build",
        "--input",
        str(landing),
        "--input-format",
        "csv",
        "--output",
        lake.root,
        "--no-dimensions",
    ]

    assert cli.main(build_args) == cli.EXIT_GATE_FAILED
    assert lake.gold.live() is None
    assert (
        cli.main([*build_args, "--min-orders", "2", "--date-format", "dd/MM/yyyy"]) == 0
    )
    assert tuples(lake.gold.live().read("kpi_dashboard")) == [("West", 650, 4, 2)]
    assert (dt.date(2026, 1, 5),) in tuples(lake.silver.read(), "order_date")
    assert tuples(lake.table("quarantine", "malformed_lines").read()) == [
        ("1.csv", 3, "2,C1")
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_resumed_csv_build_does_not_reread_source_files(spark, tmp_path, file_format):
    lake = Lake(spark, str(tmp_path / "lake"), file_format)
    landing = str(tmp_path / "landing")
    generate_uniform_orders(spark, 30).drop("ingest_seq").write.csv(
        landing, header=True
    )
    args = [
        "build",
        "--input-format",
        "csv",
        "--output",
        lake.root,
        "--format",
        file_format,
        "--load-id",
        "monday",
    ]

    assert (
        cli.main([*args, "--input", landing, "--ingestion-ts", "2026-04-01"])
        == cli.EXIT_GATE_FAILED
    )
    assert (
        cli.main(
            [
                *args,
                "--input",
                str(tmp_path / "absent"),
                "--min-orders",
                "30",
                "--no-dimensions",
            ]
        )
        == 0
    )
    assert lake.gold.live().read("fact_sales").count() == 30
    assert set(tuples(lake.bronze.read(CSV_BRONZE_SCHEMA), "ingestion_ts")) == {
        (dt.datetime(2026, 4, 1, tzinfo=dt.UTC),)
    }


def test_cli_builds_exports_and_queries(spark, lake, tmp_path, capsys):
    raw_path = str(tmp_path / "order_records.parquet")
    generate_uniform_orders(spark, Gates().min_orders).write.parquet(raw_path)
    assert (
        cli.main(
            [
                "build",
                "--input",
                raw_path,
                "--output",
                lake.root,
                "--region-order",
                "first_seen",
            ]
        )
        == 0
    )
    assert (
        cli.main(["export", "--lake", lake.root, "--output", str(tmp_path / "bi")]) == 0
    )
    assert (
        cli.main(
            [
                "query",
                "kpi_dashboard",
                "--data",
                str(tmp_path),
                "--output",
                str(tmp_path / "kpis"),
            ]
        )
        == 0
    )
    assert cli.main(["list"]) == 0

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "kpis")),
        lake.gold.live().read("kpi_dashboard"),
    )
    exported = spark.read.csv(
        str(tmp_path / "bi" / "dim_region"), "region string, region_id int", header=True
    )
    assert_same_rows(exported, lake.gold.live().read("dim_region"))
    assert "star_schema_build" in capsys.readouterr().out


def test_csv_lake_handles_multiline_records_in_build_export_and_publish(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    lake_dir = str(tmp_path / "lake")
    landing.mkdir()
    content = '\ufefforder_id,region,order_date,sales,sub_category\r\n1,West,2026-01-05,2.5,"a\r\n2,East,,9,b\n"\r\n'
    (landing / "1.csv").write_bytes(content.encode())
    csv_args = ["--input", str(landing), "--input-format", "csv", "--multiline"]
    assert (
        cli.main(
            [
                "build",
                *csv_args,
                "--output",
                lake_dir,
                "--format",
                "csv",
                "--min-orders",
                "1",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "export",
                "--lake",
                lake_dir,
                "--format",
                "csv",
                "--output",
                str(tmp_path / "bi"),
            ]
        )
        == 0
    )
    assert (tmp_path / "bi/kpi_dashboard/kpi_dashboard.csv").read_text().splitlines()[
        1:
    ] == ["West,2.5,0.0,0"]
    for source_args in (["--lake", lake_dir, "--format", "csv"], csv_args):
        assert cli.main(["publish", *source_args, "--database", "csv_test"]) == 0
        silver = tuples(
            spark.table("csv_test.silver_sales"), "order_date", "sales", "sub_category"
        )
        assert silver == [(dt.date(2026, 1, 5), 2.5, "a\r\n2,East,,9,b\n")]


def test_erasure_removes_customer_from_all_lake_files_and_is_idempotent(spark, lake):
    inactive = {"customer_id": "gone", "order_date": "2025-03-31"}
    active = {"order_date": "2025-04-01"}
    raw = records(
        spark,
        inactive,
        active,
        {"order_id": 1},
        {**inactive, "order_id": 2},
        {"customer_id": "C9", "order_date": "?"},
    )
    for _ in range(2):
        StarBuild(raw, lake, gates=None).run()
    assert erasure.erase_inactive_customers(lake, dt.date(2026, 4, 1)) == 1

    files = list_data_files(lake.root)
    stored_rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    assert {row["customer_id"] for row in stored_rows if "customer_id" in row} == {
        "C1",
        "C9",
    }
    assert tuples(lake.bronze.read(), "ingest_seq") == [(2,), (5,)]
    assert tuples(lake.gold.live().read("kpi_dashboard")) == [("West", 200, 10, 2)]
    assert cli.main(["erase", "--lake", lake.root, "--as-of", "2026-04-01"]) == 0
    assert list_data_files(lake.root) == files
    with pytest.raises(erasure.IncompleteErasureError, match="raw"):
        erasure.verify_erased(
            {"raw": raw}, records(spark, inactive).select("customer_id")
        )


def run_erasure_with_write_failure(table: Table, lake: Lake, monkeypatch) -> None:
    original_save = Table._save

    def truncate_and_fail(self, df, *args):
        if self != table:
            return original_save(self, df, *args)
        original_save(self, df.limit(0), *args)
        raise OSError("the application is gone")

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="gone"):
        patcher.setattr(Table, "_save", truncate_and_fail)
        erasure.erase_inactive_customers(lake, dt.date(2026, 4, 1))


@pytest.mark.parametrize(
    ("layer", "file_format"), [("bronze", "csv"), ("silver", "parquet")]
)
def test_erasure_rerun_recovers_from_failed_layer_write(
    spark, tmp_path, monkeypatch, layer, file_format
):
    lake = Lake(spark, str(tmp_path), file_format)
    raw = records(
        spark,
        {"customer_id": "gone", "order_date": "2024-01-01"},
        {"order_date": "2026-01-01"},
    )
    StarBuild(raw, lake, FACT_AND_KPIS, gates=None).run()
    run_erasure_with_write_failure(getattr(lake, layer), lake, monkeypatch)
    assert getattr(lake, layer).read().isEmpty()

    erasure.erase_inactive_customers(
        lake, dt.date(2026, 4, 1), gold_tables=FACT_AND_KPIS
    )
    assert [
        tuples(df, "customer_id") for df in lake.read_tables(["fact_sales"]).values()
    ] == [[("C1",)]] * 3
    assert not any(
        pq.read_metadata(path).num_rows
        for path in Path(lake.root, "pending").rglob("part-*")
    )


def test_interrupted_erasure_does_not_revert_later_build(spark, lake, monkeypatch):
    StarBuild(
        records(spark, {"order_date": "2024-01-01"}), lake, FACT_AND_KPIS, gates=None
    ).run()
    run_erasure_with_write_failure(lake.bronze, lake, monkeypatch)
    StarBuild(
        records(spark, {"customer_id": "C2", "order_date": "2026-01-01"}),
        lake,
        FACT_AND_KPIS,
        gates=None,
    ).run()
    assert (
        erasure.erase_inactive_customers(
            lake, dt.date(2026, 4, 1), gold_tables=FACT_AND_KPIS
        )
        == 0
    )
    assert tuples(lake.bronze.read(), "customer_id") == [("C2",)]
