"""Check that every built-in query expressible in SQL exactly matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortloom.catalog import get_builtin_queries
from tests.support import assert_matches_sql, spark_settings

QUERIES = get_builtin_queries()

# Approximate queries and fitted models are tested separately.
APPROXIMATE_QUERIES = {
    "approx_measurement_quantiles",
    "approx_persons_by_hierarchy",
    "cluster_marker_courses",
    "compare_treatment_outcomes",
    "first_line_propensity",
    "predict_biologic_start",
    "treatment_covariate_balance",
}
ROW_NUMBER_COLUMNS = {
    f"cdm_{table}": f"{table}_id"
    for table in (
        "condition_occurrence",
        "cost",
        "device_exposure",
        "drug_exposure",
        "location",
        "measurement",
        "observation",
        "procedure_occurrence",
        "visit_detail",
    )
}

EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]

# Force the join strategies used on large data. Results must not depend on the time zone or ANSI mode.
ADVERSE_SESSION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="module", params=["sample_data", "odd_rows_without_broadcasts"])
def comparisons(request, spark, data_root, odd_clinic):
    """Yield a comparison future per selected query. They run concurrently because each is mostly waiting."""
    if request.param == "sample_data":
        data_dir, settings = str(data_root / "sf0.01"), {}
    else:
        data_dir, settings = odd_clinic, ADVERSE_SESSION_CONF

    def compare_with_sql(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, name, ROW_NUMBER_COLUMNS.get(name)
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with spark_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
