"""Test the CLI in-process, using the shared test Spark session."""

import pytest

from duebell.cli import main
from duebell.exports import FeedHistory
from tests.datasets import WORKED_EXAMPLE, write_rows
from tests.helpers import published

AS_OF_NOON_ARGS = ("--as-of", "2024-01-31T12:00")


@pytest.fixture
def duebell(spark, capsys):
    def run_cli(*args: object) -> tuple[int, list[str]]:
        exit_code = main([str(arg) for arg in args])
        return exit_code, capsys.readouterr().out.splitlines()

    return run_cli


def test_failed_export_resumes_once_missing_table_exists(duebell, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    for table in ("patron_view", "varfield_view"):
        write_rows(source / f"{table}.parquet", table, WORKED_EXAMPLE[table])
    assert duebell(
        "export",
        "contact_lists",
        "--source",
        source,
        "--output",
        output,
        *AS_OF_NOON_ARGS,
    ) == (
        1,
        [
            "published\ttext_patrons/sms013124.txt\t4",
            "failed\tvoice_patrons/voice013124.txt\t",
        ],
    )
    phone_table = "patron_record_phone"
    write_rows(
        source / f"{phone_table}.parquet", phone_table, WORKED_EXAMPLE[phone_table]
    )
    exit_code, lines = duebell("resume", "--output", output)
    assert (exit_code, lines[-1]) == (0, "published\tvoice_patrons/voice013124.txt\t1")


def test_snapshot_is_usable_as_source_and_stale_files_are_listed(
    duebell, worked, tmp_path
):
    _, (source,) = duebell(
        "snapshot", "--source", worked, "--output", tmp_path / "copy", *AS_OF_NOON_ARGS
    )
    export_args = ("export", "voice_patrons", "--source", source, "--output", tmp_path)
    duebell(*export_args, *AS_OF_NOON_ARGS)
    _, lines = duebell(
        *export_args, "--as-of", "2024-03-02T23:30", "--zone", "America/Los_Angeles"
    )
    assert lines[0] == f"stale\t{tmp_path}/archive/voice013124.txt"
    assert list(published(tmp_path)) == ["voice_patrons/voice030224.txt"]
    intake_args = (
        "intake",
        "--source",
        tmp_path / "archive",
        "--output",
        tmp_path / "lines",
    )
    assert duebell(*intake_args) == (0, [])


def test_history_records_run_and_expires_old_runs(spark, duebell, worked, tmp_path):
    history_args = (
        "history",
        "voice_patrons",
        "--source",
        worked,
        "--output",
        tmp_path,
    )
    for day in ("2024-01-31", "2024-03-02"):
        duebell(*history_args, "--as-of", day)
    rows = FeedHistory(spark, tmp_path).read().collect()
    assert [row.file_name for row in rows] == ["voice030224.txt"]


def test_query_and_sql_commands_save_results(spark, duebell, worked, tmp_path):
    script = tmp_path / "loans.sql"
    script.write_text("SELECT * FROM checkout WHERE loanrule_code_num = :rule;")
    duebell(
        "sql",
        script,
        "--parameter",
        "rule",
        6,
        "--source",
        worked,
        "--save",
        tmp_path / "sql",
    )
    duebell(
        "query",
        "overdue_recent",
        "--source",
        worked,
        "--save",
        tmp_path / "feed",
        *AS_OF_NOON_ARGS,
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count() for name in ("sql", "feed")
    ] == [1, 3]


def test_usage_errors_and_unreachable_sources_have_distinct_exit_codes(
    duebell, worked, tmp_path
):
    config_path = tmp_path / "database.toml"
    config_path.write_text('url = "jdbc:nothing:circulation"\n[change_log]\n')
    assert duebell("extract", config_path, "--output", tmp_path)[0] == 1
    assert duebell("query", "sms_patrons", "--source", tmp_path / "nowhere")[0] == 1
    conflicting_args = (
        "export",
        "daily",
        "holds_on_shelf",
        "--source",
        worked,
        "--output",
        tmp_path,
    )
    assert duebell(*conflicting_args)[0] == 2


def test_backfill_query_respects_as_of_time_and_zone(duebell, empty, tmp_path):
    run_args = ("--as-of", "2025-06-02T03:00+00:00", "--zone", "America/Chicago")
    duebell(
        "query",
        "backfill_overdue_weekly",
        "--source",
        empty,
        "--output",
        tmp_path,
        *run_args,
    )
    file_names = sorted(published(tmp_path))
    assert (file_names[0], file_names[-1]) == (
        "Overdue/overdue052325_1.txt",
        "Overdue/overdue060125_7.txt",
    )


@pytest.mark.parametrize("command", [["snapshot"], ["query", "patron_contact_table"]])
def test_rerun_lists_replaced_version_as_stale(duebell, worked, tmp_path, command):
    for _ in range(2):
        _, lines = duebell(
            *command, "--source", worked, "--output", tmp_path, *AS_OF_NOON_ARGS
        )
    assert lines[0].startswith(f"stale\t{tmp_path}/") and lines[0].endswith("version=1")


def test_option_overrides_and_custom_sql_apply_to_published_files(
    duebell, worked, tmp_path
):
    common_args = ("--source", worked, "--output", tmp_path, *AS_OF_NOON_ARGS)
    _, lines = duebell(
        "export", "overdue_weekly", "--set", "overdue_weekly", "weeks", 1, *common_args
    )
    assert lines == ["published\tOverdue/overdue013124_1.txt\t1"]

    script = tmp_path / "loans.sql"
    script.write_text(
        "SELECT item_record_id FROM checkout WHERE loanrule_code_num = :rule"
    )
    file_args = (
        "--header",
        "item",
        "--directory",
        "Rules",
        "--stem",
        "rule",
        "--single-file",
    )
    assert duebell(
        "publish", script, "--parameter", "rule", 6, *file_args, *common_args
    ) == (0, [])
    assert (tmp_path / "Rules/rule013124.txt").read_bytes() == b"item\n16\n"
