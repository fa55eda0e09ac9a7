"""Check every query with an exact result against its reference SQL definition."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlens.definitions import get_sql_definitions
from marketlens.queries import QUERIES
from tests.builders import write_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    session_settings,
)

DEFINITIONS = get_sql_definitions()

# The edge-case tables contain timestamps that fall in this time zone's DST gap.
EDGE_CASE_CONF = {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Europe/Kyiv"}


def compare(spark, name, folder):
    result = QUERIES[name](spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, DEFINITIONS[name], folder)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, awkward_tables, tmp_path_factory):
    """Return comparison futures for one dataset, run concurrently as small queries mostly wait."""
    if request.param == "sample":
        folder, settings = request.getfixturevalue("data_root") / "sf0.01", {}
    elif request.param == "awkward":
        folder, settings = awkward_tables, EDGE_CASE_CONF
    else:
        folder, settings = write_tables(tmp_path_factory.mktemp("empty")), {}
    tests = (item for item in request.session.items if item.module is request.module)
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    with session_settings(spark, settings), ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(compare, spark, name, folder)
            for name in reversed(query_names)
        }


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
