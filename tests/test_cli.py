import json
import shlex
from pathlib import Path

import pytest

from clinimart.cli import main
from clinimart.cli.console import CONSOLE_REPORTS
from clinimart.cli.reading import REPORTS
from clinimart.paths import make_unique_name
from clinimart.sources.folder import register_tables
from clinimart.sources.schemas import TABLE_COLUMNS
from tests.support import get_test_data_dir


@pytest.fixture
def cli(spark, capsys, warehouse, serving, database, tmp_path):
    """Run a command line, check its exit status, and return the printed records."""
    placeholders = {
        "DATA": get_test_data_dir("sf0.001"),
        "MARTS": warehouse.database,
        "SERVING": serving.database,
        "JDBC": f"{database.url}#APP",
        "TMP": str(tmp_path),
    }

    def run(command: str, status: int = 0) -> list[dict]:
        args = shlex.split(command)
        for placeholder, value in placeholders.items():
            args = [arg.replace(placeholder, value) for arg in args]
        exit_code = main(args, spark)
        captured = capsys.readouterr()
        assert exit_code == status, captured.err
        return [json.loads(line) for line in captured.out.splitlines()]

    return run


def test_marts_and_reports_end_to_end(cli):
    assert len(cli("refresh-marts --source DATA --warehouse MARTS --dt 20260413")) == 12
    cli(
        "build-mart ads_department_profile --source DATA --warehouse MARTS --dt 20260413"
    )
    options = {"chart-table": "--chart disease", "city": "--city nowhere"}
    for name in REPORTS:
        rows = cli(f"report {name} --database MARTS {options.get(name, '')}")
        assert bool(rows) == (name != "city")

    monthly_trend = cli("report trend --database MARTS --period month --limit 3")
    cli(
        "build-mart ads_consultation_trend --source DATA --warehouse MARTS --dt 20260412"
    )
    assert (
        cli("report trend --database MARTS --period month --limit 3") == monthly_trend
    )
    assert [
        row["ranking"] for row in cli("report hospitals --database MARTS --page 2,2")
    ] == [3, 4]
    cli("report hospitals --database MARTS --period day", status=1)

    home_rows = cli("home-page --source DATA --database MARTS --now 2026-04-13T20:00")
    assert len({row["section"] for row in home_rows}) == 7

    cli("publish-overview --warehouse MARTS --target JDBC --dt 20260413")
    assert cli("report overview --database JDBC") == cli(
        "report overview --database MARTS"
    )


def test_export_sync_and_reconcile_commands(cli):
    assert cli(
        "export-text --database DATA --table doctors --dt 20260413 --target SERVING"
    )
    cli(
        "export-text --database DATA --table absent --target SERVING --truncate",
        status=1,
    )
    statuses = cli(
        "export --database DATA --tables absent hospitals --target JDBC", status=1
    )
    assert [status["status"] for status in statuses] == ["failed", "success"]

    sync_command = "sync --name back --warehouse MARTS --source JDBC --table ads_hospitals --target SERVING"
    assert list(
        cli(sync_command + """ --dry-run --mapping '{"city": "town"}'""")[0]
    ) == ["town"]
    (sync_result,) = cli(
        sync_command + " --target-table hospitals --slice-by hospital_id --cuts 5"
    )
    assert sync_result["row_count"] == statuses[1]["total_rows"]
    assert cli("cancel-sync --name back --warehouse MARTS")[0]["cancelled"] is False
    assert len(cli("sync-log --name back --warehouse MARTS")) == 5
    assert cli("sync-tasks --warehouse MARTS")[0]["source_table"] == "ads_hospitals"
    for target_args in (
        "JDBC",
        "SERVING --pairs hospitals=hospitals",
        "SERVING --prefix ''",
    ):
        reconciliation = cli(
            f"reconcile --source DATA --tables hospitals --target {target_args}"
        )
        assert [row["status"] for row in reconciliation if row["source_table"]] == [
            "match"
        ]

    cli("export-clipped --database DATA --table hospitals --target SERVING")
    cli(
        "export-sql 'SELECT city FROM hospitals' --database DATA --table ads_city --target SERVING"
    )
    *_, total = cli("census --source SERVING --pattern 'ads_*'")
    assert total["row_count"] == 2 * sync_result["row_count"]


def test_sql_preview_and_query_commands(cli, spark, tmp_path):
    assert len(cli("sql 'SELECT * FROM doctors' --database DATA --limit 3")) == 3
    cli("sql 'SELECT nothing FROM doctors' --database DATA", status=1)
    cli(
        "sql 'CREATE TABLE t USING parquet AS SELECT 1 AS n' --database MARTS --allow-writes"
    )
    cli("sql 'SELECT 1' --database DATA --allow-writes", status=1)
    assert len(cli("preview --source DATA --table menus --show 4")) == 4
    cli("query user_summary --data-dir DATA --output TMP/summary")
    assert spark.read.parquet(str(tmp_path / "summary")).count() == 1
    cli("clean --source DATA --warehouse DATA", status=1)


def test_named_query_accepts_now_override(cli):
    assert cli("query user_summary --data-dir DATA")[0]["recent_logins"] > 0
    assert (
        cli("query user_summary --data-dir DATA --now 2030-01-01")[0]["recent_logins"]
        == 0
    )


def test_category_training_and_prediction_commands(cli):
    cli(
        """train-categories --source DATA --model TMP/model --where "dt < '20260101'" """
    )
    assert cli("suggest-categories --source DATA --model TMP/model")[0][
        "predicted_category"
    ]


def test_ingestion_and_maintenance_commands(cli, spark, tmp_path):
    path_arg = "--path DATA/consultations.parquet"
    new_database = make_unique_name("fresh")
    (load_counts,) = cli(
        f"collect {path_arg} --warehouse {new_database} --table consultations --reject bad_time"
    )
    stages = cli(
        f"daily-run {path_arg} --source DATA --warehouse MARTS --target SERVING --dt 20260413"
    )
    assert {"stage": "rejected", "row_count": load_counts["rejected"]} in stages
    assert (
        cli(f"collection-log --warehouse {new_database} --table consultations")[0][
            "run_number"
        ]
        == 1
    )

    incremental_command = (
        "collect-new --source DATA --table audit_logs --field log_id --warehouse MARTS"
    )
    assert (
        cli(incremental_command)[0]["tally"]["accepted"]
        > cli(incremental_command)[0]["tally"]["accepted"]
        == 0
    )
    merge_command = "merge-last-login --source DATA --warehouse MARTS"
    assert (
        cli(merge_command)[0]["changed_users"]
        > cli(merge_command)[0]["changed_users"]
        == 0
    )
    for command in ("apply-logins --day 2026-04-13", "backfill-roles", "clean"):
        cli(f"{command} --source DATA --warehouse MARTS")
    cli("refresh-trend --dt all --source DATA --warehouse MARTS")
    cli("export-masked-users --source DATA --target JDBC")

    samples_path = Path(get_test_data_dir("sf0.001")) / "metric_samples.parquet"
    (tmp_path / samples_path.name).write_bytes(samples_path.read_bytes())
    cli("stream latest-metrics --path TMP --warehouse MARTS")
    assert cli("preview --source MARTS --table live_metrics")


def test_console_reports_run_against_catalog_database(cli, warehouse):
    register_tables(warehouse, get_test_data_dir("sf0.001"), TABLE_COLUMNS)
    options = {"permission-audit": "--required-permissions sync:view"}
    for name in CONSOLE_REPORTS:
        cli(f"console {name} --source MARTS --show 1 {options.get(name, '')}")

    assert cli("console search-users --source MARTS --text nobody-at-all") == []
    sources = cli(
        "console search-sources --source MARTS --source-type hive --no-connected"
    )
    assert {row["source_type"].lower() for row in sources} == {"hive"}
    history = cli(
        "console metric-history --source MARTS --entity-kind cluster --entity-id 1"
    )
    assert {(row["entity_kind"], row["entity_id"]) for row in history} == {
        ("cluster", 1)
    }
    logins_command = "console daily-logins --source MARTS --now 2026-04-13T20:00"
    assert cli(logins_command) and not cli(f"{logins_command} --logins false")
    runs = cli(
        "newest --source MARTS --table collection_runs --equals status=failed --limit 3"
    )
    assert [row["status"] for row in runs] == ["failed"] * 3


def test_stored_tasks_typed_imports_and_merged_runs(cli):
    task_args = "--name logs --warehouse MARTS"
    cli(f"define-task {task_args} --source DATA --table audit_logs --field created_at")
    assert cli("run-tasks --warehouse MARTS") == [{"logs": "completed"}]
    cli("run-tasks unknown --warehouse MARTS", status=1)
    row_count = cli("census --source DATA --pattern audit_logs")[0]["row_count"]
    assert cli("task-runs --warehouse MARTS")[0]["target_rows"] == row_count
    assert len(cli(f"task-log {task_args} --run-number 1 --level INFO")) == 3
    assert not cli(f"release-task {task_args}")[0]["released"]

    cli(
        "sql 'CREATE TABLE fees (cost int) USING parquet' --database MARTS --allow-writes"
    )
    target_args = (
        """--target MARTS --target-table fees --mapping '{"treatment_cost": "cost"}'"""
    )
    (load_counts,) = cli(
        f"import-typed --source DATA --table consultations {target_args}"
    )
    assert load_counts["accepted"] > load_counts["rejected"] > 0
    first, second = (
        cli("merge-runs --source DATA --warehouse MARTS") for _ in range(2)
    )
    assert first and sorted(map(str, first)) == sorted(map(str, second))
    assert list(cli("unused-versions --warehouse MARTS")[0]) == [
        "collection_task_totals"
    ]
