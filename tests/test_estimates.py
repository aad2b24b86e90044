"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from cohortloom.quality.queries import approx_measurement_quantiles
from cohortloom.vocabulary.queries import approx_persons_by_hierarchy
from tests.support import run_reference_sql, to_sorted_rows


@pytest.fixture(params=["sample_data", "odd_rows"])
def data_dir(request, data_root, odd_clinic):
    return str(data_root / "sf0.1") if request.param == "sample_data" else odd_clinic


def test_approx_persons_by_hierarchy_within_tolerance(spark, data_dir):
    approx_rows = to_sorted_rows(approx_persons_by_hierarchy(spark, data_dir))
    exact_rows = to_sorted_rows(
        run_reference_sql(data_dir, "exact_persons_by_hierarchy")
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for (*_, approx_count), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert approx_count >= 1 and abs(approx_count - exact_count) <= max(
            0.05 * exact_count, 2
        )


def test_approx_measurement_quantiles_within_rank_tolerance(spark, data_dir):
    profiles = to_sorted_rows(approx_measurement_quantiles(spark, data_dir))
    groups = {
        (code, units): values
        for code, units, values in to_sorted_rows(
            run_reference_sql(data_dir, "sorted_measurement_values")
        )
    }
    assert len(profiles) == len(groups)
    for code, units, count, min_value, max_value, *quantiles in profiles:
        values = groups[code, units]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles):
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
