"""Tests for the command-line interface."""

import inspect

import pytest

from fairband import cli
from fairband.streaming.bars import read_stored_bars
from tests.support.landing import collect_sorted_rows


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_options_match_job_signature(command):
    job, options = cli.COMMANDS[command]
    param_names = [option.lstrip("-").replace("-", "_") for option in options]
    inspect.signature(job).bind("feeds", "warehouse", **dict.fromkeys(param_names))


def test_rejects_invalid_date_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["signals", "--feeds", "f", "--warehouse", "w", "--run-date", "Friday"]
        )
    assert "--run-date" in capsys.readouterr().err


def test_jobs_read_upstream_output_from_warehouse(spark, landing, warehouse):
    landing.closes("DOWN", [12, 11, 10])
    landing.land("broker_accounts", [(1, None, "1000", None)])
    path_args = ["--feeds", landing.path, "--warehouse", warehouse.root.path]

    cli.main(["load-bars", *path_args], spark)
    cli.main(
        ["signals", *path_args, "--price-store", "--run-date", "2024-06-21"], spark
    )
    cli.main(["orders", *path_args, "--session", "2024-06-24"], spark)
    cli.main(["stream", "bars", *path_args], spark)
    assert collect_sorted_rows(
        warehouse.open_orders.read(), "side", "symbol", "qty"
    ) == [("buy", "DOWN", 10)]
    assert read_stored_bars(warehouse).count() == 3
