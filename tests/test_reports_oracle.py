"""Reports against reference SQL run in DuckDB over the same tables."""

import pytest

from cadenza.operators import trends
from cadenza.plans import reports
from tests.helpers import assert_same_rows


def test_performer_changes_for_all_measures_match_reference_sql(spark, sf001):
    assert_same_rows(reports.performer_change_all_measures(spark, sf001), sf001, trends.PERFORMER_CHANGE_ALL_MEASURES_SQL)


def test_performer_movers_match_reference_sql(spark, sf001):
    assert_same_rows(reports.performer_movers(spark, sf001), sf001, trends.PERFORMER_MOVERS_SQL)
