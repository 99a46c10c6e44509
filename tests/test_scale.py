"""Scalability tests: scan pruning, shuffle counts, limit pushdown and recovery from executor loss."""

import re
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit, rand, spark_partition_id

from tests.support import messages, records, tuples
from tillhouse.analytics import queries
from tillhouse.analytics.kpis import kpi_dashboard
from tillhouse.incremental.monthly_fact import MonthlyFact
from tillhouse.incremental.orders import AppendOnlySilver, CorrectedFact
from tillhouse.incremental.products import ProductDimension
from tillhouse.incremental.queries import fact_change_log
from tillhouse.model.inputs import read_cleaned_orders
from tillhouse.model.silver import to_silver
from tillhouse.operators import cooccurrence, joins, ordering
from tillhouse.operators.literals import literal_rows
from tillhouse.sources import csv_records, tables
from tillhouse.storage.batches import BatchLog, BucketedKeyedTable, KeyedTable
from tillhouse.storage.workspace import checkpoint, materialize
from tillhouse.streaming import aggregates


@pytest.fixture
def plan(capsys, settings):
    """Return a function that renders a DataFrame's physical plan as text."""
    settings({"spark.sql.maxMetadataStringLength": 1000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_shuffled_scans(df) -> list[str]:
    """Return the scans that feed an exchange. Adaptive execution must be disabled."""

    def collect_scans(node, shuffled: bool) -> list[str]:
        children, shuffled = node.children(), shuffled or "Exchange" in node.nodeName()
        if children.isEmpty():
            return [node.toString()] if shuffled else []
        return [
            scan
            for i in range(children.size())
            for scan in collect_scans(children.apply(i), shuffled)
        ]

    return collect_scans(df._jdf.queryExecution().executedPlan(), False)


def find_fully_shuffled_scans(df) -> list[str]:
    """Like ``find_shuffled_scans``, but exclude scans that a semi-join first filters to a batch's keys."""

    def collect_scans(node, shuffled: bool) -> list[str]:
        children, shuffled = node.children(), shuffled or "Exchange" in node.nodeName()
        if children.isEmpty():
            return [node.toString()] if shuffled else []
        shuffled &= "LeftSemi" not in node.simpleString(100)
        return [
            scan
            for i in range(children.size())
            for scan in collect_scans(children.apply(i), shuffled)
        ]

    return collect_scans(df._jdf.queryExecution().executedPlan(), False)


def count_scanned_rows(df) -> int:
    """Count the rows output by Parquet scans when ``df`` was collected. Adaptive execution must be disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_partition_sizes(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_dashboard_prunes_columns_and_shuffles_orders_once(spark, shop_dir, plan):
    plan_text = plan(kpi_dashboard(read_cleaned_orders(spark, shop_dir)))
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert re.findall(r"(\w+):", columns) == [
        "ingest_seq",
        "order_id",
        "customer_id",
        "region",
        "sales",
        "profit",
    ]
    # The other two shuffles move per-customer and per-region aggregates.
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_text) == [
        "region",
        "region",
        "order_id",
    ]


def test_change_log_shuffles_each_table_once(spark, shop_dir, plan):
    assert plan(fact_change_log(spark, shop_dir)).count("Exchange") == 2


def test_orders_are_partially_deduplicated_before_shuffle(spark, shop_dir, plan):
    after_shuffle, before_shuffle = plan(
        to_silver(tables.order_feed(spark, shop_dir))
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "RLIKE" in after_shuffle
    assert "RLIKE" not in before_shuffle


@pytest.mark.parametrize(
    "parse",
    [
        csv_records.text_records,
        csv_records.typed_records,
        csv_records.records_by_header,
    ],
)
def test_csv_lines_are_split_once_in_jvm_without_shuffle(spark, shop_dir, plan, parse):
    plan_text = plan(parse(tables.order_csv_lines(spark, shop_dir)))
    assert plan_text.count("regexp_extract_all") == 1
    assert "GreaterThan(line_no,1)" in plan_text
    assert not re.search("Exchange hash|Python", plan_text)


def test_lookup_table_is_broadcast_only_within_threshold(spark, plan, settings):
    df = spark.range(10)
    lookup_df = materialize(spark.range(5000).withColumn("value", rand()))
    assert "BroadcastHashJoin" in plan(
        joins.lookup(df, {"id": lookup_df}, spread_by="id")
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": 10})
    assert "Broadcast" not in plan(joins.lookup(df, {"id": lookup_df}, spread_by="id"))


def test_row_numbering_avoids_skew_with_constant_leading_sort_key(spark, spread_out):
    df = spark.range(30_000).withColumn("day", lit(1))
    sizes = get_partition_sizes(ordering.with_row_number(df, ["day", "id"]))
    assert sum(sizes) == 30_000
    assert max(sizes) < 15_000


def test_rows_scanned_per_batch_do_not_grow_with_history(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    log = BatchLog(spark, str(tmp_path))
    rows_read = []
    table = KeyedTable(log, "orders", spark.range(0).schema, ["id"])
    for batch in range(15):
        # Each batch inserts 1000 new ids and updates 300 from the previous batch.
        ids = spark.range(1000 * batch - 300, 1000 * batch + 1000, 1, 1)
        matched_df = table.matching(ids)
        assert len(matched_df.collect()) == (300 if batch else 0)
        rows_read.append(count_scanned_rows(matched_df))
        log.apply(lambda batch_id: table.upsert(ids, batch_id))
    assert 0 < max(rows_read) <= 1300


@pytest.mark.parametrize("key", ["id", "format_string('C%08d', id)"])
def test_key_range_prefilter_skips_files_despite_outlier_keys(spark, settings, key):
    settings({"spark.sql.adaptive.enabled": "false"})
    stored_df = materialize(spark.range(0, 50_000, 1, 50).selectExpr(f"{key} AS key"))
    batch_df = (
        spark.range(52_000)
        .filter("id >= 48000 OR id IN (0, 20500)")
        .selectExpr(f"{key} AS key")
    )
    matched_df = joins.semi_join(
        joins.prefilter_by_key_ranges(stored_df, batch_df, "key"), batch_df, ["key"]
    )
    assert len(matched_df.collect()) == 2002
    assert count_scanned_rows(matched_df) == 4000


@pytest.mark.parametrize("null", [[], [None]])
@pytest.mark.parametrize("count", [0, 1, 5, 6, 7, 12])
def test_key_range_prefilter_retains_all_matching_keys(spark, monkeypatch, count, null):
    monkeypatch.setattr(joins, "END_KEYS", 3)
    monkeypatch.setattr(joins, "KEY_RANGES", 4)
    long_keys = [
        0,
        2**63 - 1,
        -(2**63),
        7,
        8,
        10**12,
        500,
        -3,
        9,
        10**6,
        501,
        10**12 + 1,
    ]
    string_keys = [
        "",
        "b",
        "\U0001f9ec",
        "\uffee",
        "a",
        "a ",
        "m",
        "B",
        "é",
        "ab",
        "z" * 300,
        "0",
    ]
    for data_type, keys in (("long", long_keys), ("string", string_keys)):
        df = literal_rows(spark, [(key,) for key in [*keys, None]], f"key {data_type}")
        lookup_keys = keys[:count] + null
        filtered_df = joins.prefilter_by_key_ranges(
            df,
            literal_rows(spark, [(key,) for key in lookup_keys * 2], df.schema),
            "key",
        )
        retained_keys = {row.key for row in filtered_df.collect()}
        assert retained_keys >= set(lookup_keys) and (None in retained_keys) == bool(
            null
        )


def test_merged_fact_read_shuffles_only_changes(
    spark, awkward_dir, tmp_path, spread_out, settings
):
    fact = CorrectedFact(spark, str(tmp_path))
    fact.load(tables.order_records(spark, awkward_dir))
    fact.update(tables.order_updates(spark, awkward_dir))
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    (scan,) = find_shuffled_scans(CorrectedFact(spark, str(tmp_path)).read())
    assert "batch=1" in scan


@pytest.mark.parametrize(
    "kind", [aggregates.LiveKpis, aggregates.HourlySales, aggregates.LiveCustomers]
)
def test_streaming_lookup_does_not_shuffle_stored_orders(
    spark, tmp_path, spread_out, settings, kind
):
    job = kind(spark, str(tmp_path))
    job.commit(messages(spark, *({"order_id": order_id} for order_id in range(20))), 0)
    settings({"spark.sql.adaptive.enabled": "false"})
    matched_df = job._orders.matching(
        messages(spark, {"order_id": 3}, {"order_id": 50})
    )
    assert tuples(matched_df, "order_id") == [(3,)]
    assert not [scan for scan in find_shuffled_scans(matched_df) if "parquet" in scan]


@pytest.mark.parametrize(
    ("kind", "table"),
    [
        (AppendOnlySilver, "cleaned_sales"),
        (ProductDimension, "orders"),
    ],
)
def test_update_does_not_shuffle_stored_orders(
    spark, tmp_path, spread_out, settings, monkeypatch, kind, table
):
    job = kind(spark, str(tmp_path))
    scans = []
    original_init = DataFrameWriter.__init__
    job.load(records(spark, *[{}] * 20))
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda self, df: scans.extend(find_fully_shuffled_scans(df))
        or original_init(self, df),
    )
    job.update(messages(spark, {"order_id": 50, "customer_id": "C2"}))
    job.update(messages(spark, {"order_id": 20, "update_seq": 2, "customer_id": "C2"}))
    assert scans and not [scan for scan in scans if f"/{table}/batch=0" in scan]


@pytest.mark.parametrize("changed", [[None, 2, 50], [2, 50]])
def test_bucketing_is_preserved_after_config_change_and_compaction(
    spark, tmp_path, spread_out, settings, changed
):
    def make_df(keys, value):
        return literal_rows(
            spark, [(key, value) for key in keys], "key long, value string"
        )

    log = BatchLog(spark, str(tmp_path / "it's a lake"))
    table = BucketedKeyedTable(log, "orders", make_df([], "").schema, ["key"])
    log.apply(partial(table.upsert, make_df([None, *range(20)], "old")))
    settings({"spark.sql.shuffle.partitions": 5, "spark.sql.adaptive.enabled": "false"})
    matched_df = table.matching(make_df(changed, ""))
    assert dict(matched_df.collect()) == dict.fromkeys(changed[:-1], "old")
    assert not [scan for scan in find_shuffled_scans(matched_df) if "parquet" in scan]

    log.apply(partial(table.upsert, make_df(changed, "new")))
    expected = dict.fromkeys([None, *range(20)], "old") | dict.fromkeys(changed, "new")
    assert tuples(table.read()) == tuples(
        literal_rows(spark, expected.items(), "key long, value string")
    )
    table.compact()
    assert dict(table.read().collect()) == expected
    assert not [
        scan
        for scan in find_shuffled_scans(table.matching(make_df(changed, "")))
        if "parquet" in scan
    ]
    assert not spark.sql("SHOW TABLES IN default LIKE 'tillhouse_buckets_*'").count()


def test_min_overlap_prunes_pairs_of_best_seller_and_rare_products(spark, monkeypatch):
    candidate_counts = []
    monkeypatch.setattr(
        cooccurrence,
        "checkpoint",
        lambda pairs: candidate_counts.append(pairs.count()) or checkpoint(pairs),
    )
    # Each of 50 rare products shares both of its baskets with the best seller.
    basket_items = spark.range(100).selectExpr(
        "id AS basket", "explode(array(-1L, id div 2)) AS item"
    )
    for overlap in (Fraction(0), Fraction(15, 100)):
        cooccurrence.frequent_pairs(basket_items, 2, min_overlap=overlap)
    assert candidate_counts == [50, 0]


def test_hot_key_count_grows_with_partition_count(spark):
    df = spark.range(40_000).selectExpr("if(id < 30000, id % 300, id) AS key")
    assert [
        len(joins._find_hot_keys(df, [("key",)], num_partitions, 1)["key",])
        for num_partitions in (8, 1000)
    ] == [0, 300]


def test_salted_join_distributes_hot_key_across_partitions(spark, spread_out, settings):
    settings({"spark.sql.shuffle.partitions": 8})
    df = spark.range(40_000).selectExpr("id", "if(id < 30000, 0, id) AS key")
    joined_df = joins.salted_join_with_counts(
        df, materialize(df.groupBy("key").count()), "key", "count", spread_by="id"
    )
    assert max(get_partition_sizes(joined_df)) < 15_000
    assert tuples(joined_df.groupBy(col("count").alias("size")).count()) == [
        (1, 10_000),
        (30_000, 30_000),
    ]


def test_reaggregating_hot_customer_key_avoids_skew(
    spark, tmp_path, spread_out, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": 8})
    lookup_results = []
    job = aggregates.LiveCustomers(spark, str(tmp_path))

    def spy_lookup(*args, **kwargs):
        lookup_results.append(joins.lookup(*args, **kwargs))
        return lookup_results[-1]

    monkeypatch.setattr(aggregates, "lookup", spy_lookup)
    skewed_df = messages(spark, {}).withColumn(
        "order_id", expr("explode(sequence(1L, 30000L))")
    )
    job.log.apply(
        partial(job.process, skewed_df.withColumn("update_seq", col("order_id") + 1))
    )
    job.log.apply(partial(job.process, messages(spark, {"customer_id": "C2"})))
    assert max(get_partition_sizes(lookup_results[0])) < 15_000
    assert tuples(job.read(), "customer_id", "orders") == [("C1", 29_999), ("C2", 1)]


def test_month_filter_prunes_fact_partitions(spark, awkward_dir, tmp_path, plan):
    fact = MonthlyFact(spark, str(tmp_path))
    fact.load(tables.order_records(spark, awkward_dir))
    assert re.search(
        r"PartitionFilters: \[[^]]*month",
        plan(fact.read().filter("month = DATE'2025-03-01'")),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.segment_transitions,
        queries.product_abc_classes,
        queries.product_affinity,
    ],
)
def test_result_is_recomputed_identically_after_executor_storage_loss(
    spark, awkward_dir, spread_out, query
):
    result = query(spark, awkward_dir)
    expected = set(result.collect())

    context = spark.sparkContext._jsc.sc()
    context.dagScheduler().workerRemoved(
        "worker", context.env().blockManager().blockManagerId().host(), "lost"
    )
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert set(result.collect()) == expected
