import logging

import pytest

from roadair import cli
from roadair.queries.tables_sql import COLLECT_TO_CATALOG
from roadair.sources.store import read_gold
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("home")


@pytest.fixture(scope="module")
def run(spark, tables, home):
    """Run an initial refresh and return a function that invokes the CLI with the test config."""
    directories = ("landing", "silver", "gold", "model", "checkpoint")
    settings = {name: home / name for name in directories}
    settings |= {
        "inputs": tables,
        "archive": f"{tables}/landing_files.parquet",
        "database": "cli",
    }
    config = home / "roadair.toml"
    config.write_text(
        "".join(f'{name} = "{value}"\n' for name, value in settings.items())
    )

    def run_cli(*args):
        return cli.main([*map(str, args), "--config", str(config)])

    assert run_cli("refresh") == 0
    return run_cli


def test_refresh_and_follow_are_idempotent(spark, tables, home, run):
    for command in ("refresh", "follow"):
        assert run(command) == 0
    expected = run_sql(COLLECT_TO_CATALOG, tables)
    assert_same_rows(spark.table("cli.aqi_traffic_hourly"), expected)
    assert_same_rows(read_gold(spark, str(home / "gold")), expected)


def test_sql_command_queries_registered_table(run, capsys):
    statement = "SELECT is_rush_hour, round(avg(avg_aqi), 1) FROM cli.aqi_traffic_hourly GROUP BY 1"
    assert run("sql", statement) == 0
    assert "|false" in capsys.readouterr().out


def test_train_then_predict(spark, tables, home, run, capsys):
    assert run("train") == 0
    sample_aqi = capsys.readouterr().out.splitlines()[3].split("|")[-2]
    assert (
        run("predict", "--speed", 20, "--congestion", 0.65, "--hour", 8, "--rush-hour")
        == 0
    )
    assert float(capsys.readouterr().out) == pytest.approx(float(sample_aqi))

    scenarios_path = f"{tables}/scenarios.parquet"
    assert run("score", "--situations", scenarios_path, "--output", home) == 0
    predictions_df = spark.read.parquet(f"{home}/predictions")
    assert predictions_df.count() == spark.read.parquet(scenarios_path).count()


def test_as_of_is_accepted_only_by_queries_that_support_it(spark, home, run):
    assert (
        run("query", "air_request_plan", "--as-of", "2025-01-02", "--output", home) == 0
    )
    assert (
        spark.read.parquet(f"{home}/air_request_plan").first().date_to
        == "2025-01-02T00:00:00Z"
    )
    with pytest.raises(SystemExit):
        run("query", "gold_preview", "--as-of", "2025-01-02")


def test_monitor_processes_backlog_and_prints_view(home, run, capsys):
    assert run("monitor", "windows", "--output", home) == 0
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_failed_step_is_logged_and_aborts_refresh(run, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "roadair"):
        assert run("refresh", "--grid-steps", 0, "--gold", tmp_path / "gold") == 1
    assert "step 'land air runs' succeeded in" in caplog.text
    assert "step 'land traffic runs' failed after" in caplog.text
    assert not (tmp_path / "gold").exists()


def test_rules_are_loaded_from_config(tmp_path):
    config = tmp_path / "roadair.toml"
    lines = [
        'gold = "a"',
        'model = "b"',
        "[rules]",
        "rush_hours = [6, 7]",
        "rekey_traffic = true",
    ]
    config.write_text("\n".join(lines))
    args = cli.parse_arguments(["--config", str(config), "train", "--gold", "c"])
    assert (args.gold, args.model) == ("c", "b")
    assert (args.rules.rush_hours, args.rules.rekey_traffic) == ((6, 7), True)


@pytest.mark.parametrize("text", ['glod = "a"', "[rules]\nrush = [1]", "gold ="])
def test_invalid_config_is_rejected(tmp_path, text):
    (tmp_path / "roadair.toml").write_text(text)
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--config", str(tmp_path / "roadair.toml"), "list"])


def test_list_prints_query_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert "Is the air worse at rush hour?" in capsys.readouterr().out
