"""Test cross-feed consistency, feed options and physical query plans."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from duebell import Tables, plans
from duebell.session import FORCE_SKEW_JOIN_SETTING
from tests.datasets import WORKED_EXAMPLE, utc, write_tables
from tests.helpers import row_counts, executed_plan, settings, shuffle_row_counts
from tests.test_operators import NO_COALESCE_SETTINGS, TINY_PARTITION_SETTINGS


def test_narrower_feeds_are_subsets_and_overdue_is_disjoint_from_renewals(spark, messy):
    recent = row_counts(plans.overdue_recent(spark, messy))
    upcoming = row_counts(plans.renewals_upcoming(spark, messy))
    assert row_counts(plans.overdue_weekly(spark, messy, weeks=4).drop("week")) < recent
    assert row_counts(plans.renewals_exact(spark, messy)) < upcoming
    assert not recent & upcoming


def test_hold_counts_include_join_fan_out_except_in_true_counts_feed(spark, worked):
    def get_hold_counts(feed):
        return tuple(feed(spark, worked).filter("item_no = 'i504a'").first()[7:9])

    assert get_hold_counts(plans.overdue_recent) == (6, 6)
    assert get_hold_counts(plans.overdue_true_hold_counts) == (2, 3)


def test_duplicate_rows_are_counted_without_join_explosion(spark, tmp_path):
    duplicated_tables = (
        "checkout",
        "varfield",
        "bib_record_item_record_link",
        "subfield",
    )
    tables = {
        **WORKED_EXAMPLE,
        **{name: WORKED_EXAMPLE[name] * 1_000 for name in duplicated_tables},
    }
    notices = plans.overdue_recent(spark, write_tables(tmp_path, **tables))
    assert notices.agg(F.count("*"), F.max("bib_holds")).first() == (3, 6 * 1_000**4)


def test_local_time_window_uses_utc_offset_at_each_boundary(spark, tmp_path):
    boundary_times = [
        "2023-10-20 06:59:59",
        "2023-10-20 07:00",
        "2023-11-19 07:59:59",
        "2023-11-19 08:00",
    ]
    checkout = [(1, 14, utc(due), rule) for rule, due in enumerate(boundary_times)]
    source = write_tables(tmp_path, **{**WORKED_EXAMPLE, "checkout": checkout})
    notices = plans.overdue_local_time(spark, source).select("loan_rule", "due_date")
    assert sorted(row_counts(notices)) == [(1, "10-20-2023"), (2, "11-18-2023")]


def test_ready_holds_statuses_and_delay_are_configurable(spark, worked):
    ready_holds = plans.holds_ready(
        spark, worked, hold_statuses=["b"], delay=timedelta(minutes=59)
    )
    assert [row.item_no for row in ready_holds.collect()] == ["i502a"]


def test_due_date_and_marc_tag_predicates_are_pushed_down(spark, worked):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(plans.overdue_weekly(spark, worked))
    for pushed_filter in (
        "GreaterThanOrEqual(due_gmt",
        "LessThan(due_gmt",
        "EqualTo(marc_tag,245)",
    ):
        assert pushed_filter in plan
    for unwanted in (
        "Python",
        "CartesianProduct",
        "NestedLoop",
        "checkout_gmt",
        "placed_gmt",
    ):
        assert unwanted not in plan


@pytest.mark.parametrize("splits_on_demand", ["true", "false"])
def test_feeds_are_unchanged_by_shuffle_joins_and_repartitioning(
    spark, messy, splits_on_demand
):
    tables = Tables(spark, messy)
    repartitioned = tables.replacing(
        checkout=tables["checkout"].repartition(5),
        hold_request=tables["hold_request"].repartition(3),
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        FORCE_SKEW_JOIN_SETTING: splits_on_demand,
    }
    for feed in (plans.overdue_recent, plans.holds_ready):
        expected = row_counts(feed(spark, tables))
        with settings(spark, shuffle_join_settings):
            assert row_counts(feed(spark, repartitioned)) == expected


@pytest.mark.parametrize("splits_on_demand", ["true", "false"])
def test_no_catalogue_input_is_shuffled_twice(
    spark, worked, tmp_path, splits_on_demand
):
    unrelated_ids = range(1_000, 3_000)
    unrelated_rows = {
        "bib_record_item_record_link": [(n, n) for n in unrelated_ids],
        "varfield": [(n, code, None, "text") for n in unrelated_ids for code in "bt"],
        "subfield": [(n, "245", "a", "text") for n in unrelated_ids],
        "hold_request": [(n, 1, n, "0") for n in unrelated_ids],
    }
    tables = {
        name: rows + unrelated_rows.get(name, [])
        for name, rows in WORKED_EXAMPLE.items()
    }
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        FORCE_SKEW_JOIN_SETTING: splits_on_demand,
    }
    with settings(spark, shuffle_join_settings):
        notices = plans.overdue_recent(spark, write_tables(tmp_path, **tables))
        shuffle_sizes = shuffle_row_counts(notices)
    # One shuffle each for bib links, barcodes, MARC titles, plain titles, item holds and bib holds
    assert sum(shuffle_sizes) // len(unrelated_ids) == 6
    assert row_counts(notices) == row_counts(plans.overdue_recent(spark, worked))


@pytest.mark.parametrize("splits_on_demand", ["true", "false"])
def test_skew_join_splits_hot_patron_and_bib_keys(spark, tmp_path, splits_on_demand):
    item_ids = range(100_000, 130_000)
    source = write_tables(
        tmp_path,
        checkout=[(n % 997 if n % 3 else 1, n, utc("2024-01-24")) for n in item_ids],
        patron_record=[(n,) for n in range(997)],
        item_record=[(n,) for n in item_ids],
        record_metadata=[
            (-1, "b"),
            *[(n, "p") for n in range(997)],
            *[(n, "i", n) for n in item_ids],
        ],
        bib_record_item_record_link=[(-n if n % 3 < 2 else -1, n) for n in item_ids],
        varfield=[(n, "b") for n in item_ids],
    )
    tables = Tables(spark, source)
    repartitioned = tables.replacing(checkout=tables["checkout"].repartition(8))
    with settings(
        spark,
        TINY_PARTITION_SETTINGS
        | NO_COALESCE_SETTINGS
        | {FORCE_SKEW_JOIN_SETTING: splits_on_demand},
    ):
        plan = executed_plan(plans.overdue_recent(spark, repartitioned))
    skewed_join_keys = re.findall(r"skew=true.*_side_(patron|bib)_id", plan)
    assert sorted(skewed_join_keys) == ["bib", "bib", "patron", "patron"]
