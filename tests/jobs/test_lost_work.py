"""Check that job results are unchanged when shuffle output is lost, as on executor failure."""

import pytest
from segmentry.plans.properties import acquire, features, plots, selection
from tests.support import assert_rows_equal, losing_shuffle_output


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "job",
    [
        acquire.cached_property_snapshot,
        selection.sort_by_year_built,
        features.rank_encode_properties,
        plots.county_error_box_stats,
    ],
)
def test_lost_shuffle_output_is_recomputed_deterministically(spark, odd_dir, job):
    expected = job(spark, odd_dir).collect()
    with losing_shuffle_output(spark) as lost_output:
        actual = job(spark, odd_dir).collect()
    assert lost_output
    assert_rows_equal(actual, expected)
