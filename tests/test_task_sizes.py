"""Tests that rows per task stay bounded even when the session has few shuffle partitions."""

import pytest

from starforge import sizing
from starforge.operators import windows
from starforge.reports import queries as reports
from starforge.reports import sql
from starforge.scratch import materialize
from starforge.session import session_settings, get_shuffle_partitions
from tests.support.compare import assert_matches_sql
from tests.support.leagues import write_leagues
from tests.support.work import measured

ROWS_PER_TASK = 600
TWO_PARTITIONS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.mark.parametrize("name", ["standings_by_day", "club_streaks", "club_form"])
def test_report_task_count_scales_with_row_count(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(windows, "SINGLE_TASK_ROWS", 800)
    data_dir = write_leagues(tmp_path, 12)
    with session_settings(spark, TWO_PARTITIONS):
        with measured(spark) as metrics:
            result_df = materialize(getattr(reports, name)(spark, data_dir))
        assert get_shuffle_partitions(spark) == 2
    assert metrics.rows_per_task < 5 * ROWS_PER_TASK
    assert_matches_sql(result_df, data_dir, getattr(sql, name.upper()))
