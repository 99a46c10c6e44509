"""Test catalog queries against their reference SQL on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import MULTI_PARTITION_CONF, assert_same_rows, run_sql
from tillhouse.catalog import all_queries, get_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module", params=["shop_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, awkward_dir):
    """Yield futures for the selected queries. They run concurrently because one small query can't use all cores."""
    session = spark.newSession()
    for key, value in MULTI_PARTITION_CONF.items() if data_dir == awkward_dir else ():
        session.conf.set(key, value)
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(session, data_dir).toArrow(), QUERIES[name]
            )
            for name in dict.fromkeys(selected_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, data_dir, results):
    assert_same_rows(
        results[name].result(), run_sql(data_dir, get_reference_sql(QUERIES[name]))
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_is_empty_iff_input_is_empty(
    name, data_dir, empty_dir, results
):
    assert (results[name].result().num_rows == 0) == (data_dir == empty_dir)
