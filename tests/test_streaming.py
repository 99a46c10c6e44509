"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries, replays or failures."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, messages, records, run_sql, tuples
from tillhouse import cli
from tillhouse.catalog import with_shared_definitions
from tillhouse.model.dimensions import dim_customer, dim_product
from tillhouse.model.silver import to_silver
from tillhouse.quality.gates import Gates
from tillhouse.schemas import ORDER_FIELDS
from tillhouse.sources.tables import order_updates
from tillhouse.storage import files
from tillhouse.streaming import queries
from tillhouse.streaming.aggregates import HourlySales, LiveCustomers, LiveKpis
from tillhouse.streaming.deliveries import DeliveryValidator, LateMessageRouter
from tillhouse.streaming.job import watch_messages
from tillhouse.streaming.layers import BronzeIngest, EnrichedOrders, SilverDedup

# Simulate out-of-order messages, deliveries split across batches, and duplicates across batches.
OUT_OF_ORDER_BATCH_FILTERS = [
    "update_seq > 600000",
    "update_seq NOT BETWEEN 300000 AND 900000",
    "update_seq BETWEEN 250000 AND 600000",
]


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends messages to the landing directory and runs a job on the available data."""

    def land_and_run(job, df):
        df.write.mode("append").parquet(str(tmp_path / "landing"))
        job.catch_up(watch_messages(spark, str(tmp_path / "landing")))

    return land_and_run


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.mark.parametrize("job_type", [SilverDedup, HourlySales])
def test_replaying_committed_batch_is_idempotent(
    spark, root, deliver, monkeypatch, job_type
):
    create_marker = files.create_marker

    def commit_and_crash(session, path):
        create_marker(session, path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_marker", commit_and_crash)
        deliver(job_type(spark, root), messages(spark, {"sales": 1.0}))
    deliver(job_type(spark, root), messages(spark, {"update_seq": 2, "sales": 50.0}))
    (row,) = job_type(spark, root).read().collect()
    assert row["sales" if job_type is SilverDedup else "total_sales"] == 1


def test_messages_are_enriched_once_and_null_join_keys_do_not_match(
    spark, root, deliver
):
    history = to_silver(
        records(
            spark,
            {"sales": 600.0},
            {"order_id": None, "customer_id": None, "product_id": None},
        )
    )
    null_id_message = {
        "update_seq": 5,
        "order_id": None,
        "customer_id": None,
        "product_id": None,
    }
    for batch in (
        [null_id_message, null_id_message],
        [{"update_seq": 1}, null_id_message, {"update_seq": 9, "order_id": 7}],
    ):
        job = EnrichedOrders(
            spark, root, dim_customer(history), dim_product(history), history
        )
        deliver(job, messages(spark, *batch))
    assert set(
        tuples(job.read(), "update_seq", "customer_segment", "category", "known_order")
    ) == {
        (1, "Medium Value", "Garden", True),
        (5, None, None, False),
        (9, "Medium Value", "Garden", False),
    }
    assert job.read().count() == 3


def test_partial_delivery_is_quarantined_until_min_orders_is_met(spark, root, deliver):
    job = DeliveryValidator(spark, root, Gates(min_orders=2))
    deliver(job, messages(spark, {}, {}))
    assert (job.accepted().count(), job.quarantined().count()) == (0, 2)
    deliver(job, messages(spark, {"update_seq": 3, "order_id": 2}))
    assert (job.accepted().count(), job.quarantined().count()) == (2, 0)


def test_messages_over_one_day_behind_prior_deliveries_are_routed_late_without_loss(
    spark, root, deliver
):
    max_event_time = dt.datetime(2026, 4, 1, 9, tzinfo=dt.UTC)
    day = dt.timedelta(days=1)
    deliver(
        LateMessageRouter(spark, root),
        messages(
            spark, {"sent_at": max_event_time}, {"sent_at": max_event_time - 9 * day}
        ),
    )

    event_times = [
        max_event_time - day,
        max_event_time - day - dt.timedelta(microseconds=1),
        None,
        max_event_time + 5 * day,
    ]
    next_day = (max_event_time + day).date()
    second_delivery = [
        {"update_seq": seq, "batch_date": next_day, "sent_at": sent_at}
        for seq, sent_at in enumerate(event_times, 3)
    ]
    job = LateMessageRouter(spark, root)
    deliver(job, messages(spark, {"sent_at": max_event_time}, *second_delivery))
    assert tuples(job.read(), "update_seq", "seconds_behind") == [(4, 86_400)]
    assert tuples(job.on_time.read(), "update_seq") == [(1,), (2,), (3,), (5,), (6,)]


def test_running_job_processes_new_files_one_per_batch(spark, root, tmp_path):
    landing_dir = str(tmp_path / "landing")
    job = LiveKpis(spark, root)
    for seq in (1, 2):
        messages(spark, {"update_seq": seq, "order_id": seq}).write.mode(
            "append"
        ).parquet(landing_dir)
    query = job.start(
        watch_messages(spark, landing_dir, files_per_batch=1), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert tuples(job.read(), "region", "total_sales") == [("West", 200)]
        assert job.log.committed() == [0, 1]

        messages(spark, {"update_seq": 3, "order_id": 1, "region": "East"}).write.mode(
            "append"
        ).parquet(landing_dir)
        query.processAllAvailable()
        assert tuples(job.read(), "region", "total_sales") == [
            ("East", 100),
            ("West", 100),
        ]
    finally:
        query.stop()


def test_bronze_stream_ingests_each_record_exactly_once(spark, awkward_dir):
    bronze_df = queries.stream_bronze_ingest(spark, awkward_dir)
    expected = run_sql(
        awkward_dir,
        with_shared_definitions("SELECT * EXCLUDE (line_no) FROM csv_records"),
    )
    assert_same_rows(bronze_df.drop("ingestion_ts"), expected)
    assert bronze_df.filter("ingestion_ts IS NULL").isEmpty()


def test_cli_ingests_only_new_files_regardless_of_mtime(spark, root, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, mtime in [("monday.csv", 1.7e9), ("tuesday.csv", 1e9)]:
        # The last line is intentionally truncated.
        (landing_dir / name).write_text(
            ",".join(ORDER_FIELDS) + "\n" + "1,C1,P1,West,,1,5,1,a,b\n" * 2 + "1,C1\n"
        )
        os.utime(landing_dir / name, (mtime, mtime))
        assert (
            cli.main(
                ["stream", "bronze", "--landing", str(landing_dir), "--output", root]
            )
            == 0
        )
    job = BronzeIngest(spark, root)
    assert (
        tuples(job.read(), "file_name")
        == [("monday.csv",)] * 2 + [("tuesday.csv",)] * 2
    )
    assert tuples(job.malformed.read()) == [
        ("monday.csv", 4, "1,C1"),
        ("tuesday.csv", 4, "1,C1"),
    ]
