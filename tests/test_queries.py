"""Test every named query end to end against a non-Spark reference implementation.

Queries on such small inputs leave most cores idle, so a fixture runs the queries for each data
directory concurrently. Each test then retrieves its own query's result or exception.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.builders import write_data_folder
from tests.support.compare import collect_rows
from tests.support.expectations import check_query
from tests.support.messy import generate_messy_tables, make_infinite_quartile_tables
from tests.support.settings import CLUSTER_LIKE_CONF
from tillroll.catalog import discover_queries
from tillroll.common.session import configured
from tillroll.schema import SchemaError

QUERIES = discover_queries()
MAX_CONCURRENT_QUERIES = 6


def check_selected_queries(request, spark, data_dir):
    """Run and check the query for each selected test that uses the requesting fixture."""

    def run_and_check(name):
        rows = collect_rows(QUERIES[name](spark, data_dir))
        check_query(name, rows, data_dir)
        return rows

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {name: pool.submit(run_and_check, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, data_root):
    return check_selected_queries(request, spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def on_larger_sample(request, spark, data_root):
    return check_selected_queries(request, spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def on_messy(request, spark, tmp_path_factory):
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables()
    )
    with configured(spark, CLUSTER_LIKE_CONF):
        return check_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    return check_selected_queries(
        request, spark, write_data_folder(tmp_path_factory.mktemp("empty"))
    )


@pytest.fixture(scope="module")
def on_unfenced(request, spark, tmp_path_factory):
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("unfenced"), **make_infinite_quartile_tables()
    )
    return check_selected_queries(request, spark, data_dir)


def test_curate_csv_uploads_raises_when_no_header_is_found(spark, tmp_path):
    with pytest.raises(SchemaError, match="Sales"):
        QUERIES["curate_csv_uploads"](spark, write_data_folder(tmp_path))


@pytest.mark.parametrize(
    "name",
    [
        "iqr_fences_approx",
        "fence_drift_by_month",
        "approx_active_customers",
        "approx_margin_percentiles",
        "loss_risk_model",
        "monthly_sales_forecast",
        "customer_segments",
    ],
)
def test_approximations_and_models_stay_accurate_on_larger_sample(
    on_larger_sample, name
):
    on_larger_sample[name].result()
