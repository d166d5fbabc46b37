"""Tests for running queries from the command line."""

import pytest

from starforge import cli
from starforge.plans import sql
from tests.support.compare import assert_matches_sql


def test_list_shows_all_queries_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == cli.discover_queries().keys()
        and "league_table" in descriptions
    )


def test_run_writes_result_and_rejection_report(
    spark, made_up_dir, warehouse, tmp_path
):
    output_path = str(tmp_path / "result")
    options = ["--target", warehouse.root, "--output", output_path]
    assert cli.main(["run", "natural_dim_season", made_up_dir, *options]) == 0
    assert_matches_sql(
        spark.read.parquet(output_path), made_up_dir, sql.NATURAL_DIM_SEASON
    )
    assert warehouse.read("refused_natural_dim_season").first().reason == "too_long"


def test_run_rejects_unsupported_option(made_up_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "league_table", made_up_dir, "--strict"])
    assert "doesn't take --strict" in capsys.readouterr().err
