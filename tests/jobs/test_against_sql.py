"""Compare each job's output with its reference SQL query, where one exists."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from segmentry.plans import all_jobs
from segmentry.session import run_concurrently
from tests.support import assert_matches_sql

JOBS = all_jobs()


def get_reference_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    def check_job(data_dir):
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, get_reference_sql(name)
        )

    run_concurrently(
        spark,
        lambda: check_job(sample_dir),
        lambda: check_job(odd_dir),
        lambda: check_job(empty_dir),
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    [
        "acquire_property_snapshot",
        "error_box_stats",
        "iqr_multiplier_sweep",
        "minmax_scale_by_county",
        "ordinal_encode_from_train",
        "prepare_sales_history",
        "repeated_transactions",
        "sort_by_year_built",
        "sparse_encode_properties",
        "zip_value_counts",
    ],
)
def test_job_matches_reference_sql_without_broadcast_joins(spark, odd_dir, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, get_reference_sql(name))
