"""Tests for the command-line interface."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support.tables import date, collect_rows
from tillwise import catalog, cli
from tillwise.jobs import menu_changes, reports
from tillwise.plans.delivery.pricing import PriceList
from tillwise.plans.restaurant.queries import points_after_lapses
from tillwise.sources.schemas import RATINGS


def test_list_shows_each_entry_point_once_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    entries = [line.split(maxsplit=1) for line in lines if line.startswith(" ")]
    assert sorted(name for name, _description in entries) == sorted(
        catalog.get_entry_points()
    )


def test_run_query_prints_and_writes_result(awkward_dir, output, capsys):
    path_args = ["--data", awkward_dir, "--output", output.folder]
    cli.main(["run", "top_spenders", *path_args, "--set", "places=2"])
    assert "total_spent" in capsys.readouterr().out
    assert len(collect_rows(output.read("top_spenders"))) == 2


def test_run_job_prints_output_location(awkward, awkward_dir, output, capsys):
    cli.main(["run", "ratings_table", "--data", awkward_dir, "--output", output.folder])
    assert output.folder in capsys.readouterr().out
    assert output.read(RATINGS).count() == len(awkward[RATINGS])


def test_sql_reads_stored_and_plain_tables(spark, output, capsys):
    output.table("stored").replace(spark.range(300))
    spark.range(21).write.parquet(output.plain_path("plain"))
    statement = "SELECT count(*) FROM (TABLE stored UNION ALL TABLE plain)"
    cli.main(["sql", statement, "--data", output.folder])
    assert "321" in capsys.readouterr().out


def test_options_are_cast_to_the_type_of_their_defaults():
    price_overrides = [("prices.extra_fee", "2"), ("prices.pay_per_km", "0.45")]
    assert cli.parse_options(reports.revenue_and_profit_report, price_overrides) == {
        "prices": PriceList(extra_fee=2, pay_per_km=Decimal("0.45"))
    }
    loyalty_options = cli.parse_options(
        reports.loyalty_report, [("as_of", "2021-06-30")]
    )
    assert loyalty_options["as_of"] == date("2021-06-30")
    expiry_options = cli.parse_options(points_after_lapses, [("as_of", "2021-06-30")])
    assert expiry_options["as_of"] == date("2021-06-30")
    menu_options = cli.parse_options(menu_changes.add_menu_item, [("recipe", "9:1, 2")])
    assert menu_options["recipe"] == (9, "1, 2")


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["no_such_job"], "nothing is named"),
        (["top_spenders", "--set", "rows=2"], "it has: places"),
        (["top_spenders", "--set", "places=many"], "many"),
        (["top_spenders", "--set", "places"], "KEY=VALUE"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--data", "unused"])
    assert message in capsys.readouterr().err
