"""Tests for reporting on the stored star schema as of each batch, in a single pass over its orders."""

import datetime as dt
from functools import partial

import pytest

from tests.support import messages, tuples
from tillhouse.operators.literals import literal_rows
from tillhouse.storage.batches import BatchLog, BucketedKeyedTable


def test_versions_return_batch_bitmasks_across_compaction(spark, tmp_path):
    make_df = partial(literal_rows, spark, schema="key long, value string")
    log = BatchLog(spark, str(tmp_path))
    table = BucketedKeyedTable(log, "orders", make_df([]).schema, ["key"])
    log.apply(partial(table.upsert, make_df([(1, "a"), (None, "b")])))
    log.apply(partial(table.upsert, make_df([(1, "c")])))
    table.compact()
    log.apply(partial(table.upsert, make_df([(None, "d")])))
    all_versions = {
        (1, "a", 0b001),
        (1, "c", 0b110),
        (None, "b", 0b011),
        (None, "d", 0b100),
    }
    assert set(tuples(table.versions(range(3)))) == all_versions
    assert set(tuples(table.versions(range(1, 3)))) == {
        (1, "c", 0b11),
        (None, "b", 0b01),
        (None, "d", 0b10),
    }
    with pytest.raises(ValueError, match="at most"):
        table.versions(range(63))
