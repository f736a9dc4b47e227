"""Tests comparing the models with simple baselines on held-out rows and brute-force results."""

import heapq
import itertools
import random
import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from duebell import Tables, models
from duebell.models.models_sql import (
    LABELLED_LOANS_SQL,
    PATRON_ACTIVITY_SQL,
    TITLE_COPIES_AND_HOLDS_SQL,
)
from duebell.reports.reports_sql import HOLD_QUEUE_POSITIONS_SQL
from tests.datasets import utc, write_tables
from tests.helpers import assert_matches_sql, run_duckdb, sample_source

BALANCES_SQL = (
    "SELECT id AS patron_id, ifnull(owed_amt, 0)::DOUBLE AS owed FROM patron_record"
)


@pytest.fixture(scope="module")
def larger() -> str:
    return sample_source("sf0.01")


@pytest.mark.parametrize("dataset", ["messy", "worked", "empty"])
@pytest.mark.parametrize(
    ("model", "facts", "output", "most"),
    [
        (models.overdue_risk_scores, LABELLED_LOANS_SQL, "risk", 1),
        (
            models.hold_demand_model,
            TITLE_COPIES_AND_HOLDS_SQL,
            "predicted_log_holds",
            50,
        ),
        (models.patron_segments, PATRON_ACTIVITY_SQL, "segment", 4),
    ],
    ids=["risk", "demand", "segments"],
)
def test_every_row_has_prediction_in_range(
    spark, request, dataset, model, facts, output, most
):
    folder = request.getfixturevalue(dataset)
    predictions_df = model(spark, folder)
    assert_matches_sql(predictions_df.drop(output), facts, folder)
    assert all(0 <= row[output] <= most for row in predictions_df.collect())


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_risk_model_beats_balance_baseline_on_held_out_auc(spark, larger):
    scored = models.overdue_risk_scores(spark, larger).where("held_out").toPandas()
    scored = scored.merge(run_duckdb(BALANCES_SQL, larger).to_pandas())
    baseline = area_under_curve(scored.owed, scored.overdue)
    assert area_under_curve(scored.risk, scored.overdue) > baseline


def test_held_out_labels_do_not_leak_into_risk_model(spark, messy):
    tables = Tables(spark, messy)
    shifted_df = tables["checkout"].selectExpr(
        "* EXCEPT (due_gmt)",
        "due_gmt + make_dt_interval(IF(patron_record_id % 5 = 0, 99, 0)) AS due_gmt",
    )
    before, after = [
        sorted(row.risk for row in models.overdue_risk_scores(spark, source).collect())
        for source in (tables, tables.replacing(checkout=shifted_df))
    ]
    assert after == pytest.approx(before)


def test_demand_model_beats_copy_count_baseline(spark, larger):
    titles = models.hold_demand_model(spark, larger).toPandas()
    log_copies = np.log1p(titles.copies)
    log_holds = np.log1p(titles.holds)
    held_out = titles.held_out
    baseline = np.polyval(
        np.polyfit(log_copies[~held_out], log_holds[~held_out], 1), log_copies
    )
    predictions = (titles.predicted_log_holds, baseline)
    errors = [
        ((predicted - log_holds)[held_out] ** 2).mean() for predicted in predictions
    ]
    assert errors[0] < errors[1]


def segmented_points(spark, folder) -> tuple[np.ndarray, np.ndarray]:
    balances = run_duckdb(BALANCES_SQL, folder).to_pandas()
    patrons = models.patron_segments(spark, folder).toPandas().merge(balances)
    log_features = np.log1p(
        patrons[["loans", "overdue_loans", "holds", "owed"]].clip(lower=0)
    )
    points = ((log_features - log_features.mean()) / log_features.std(ddof=0)).fillna(0)
    assert (
        patrons.segment.groupby([points[name] for name in points]).nunique().max() == 1
    )
    return points.to_numpy(), patrons.segment.to_numpy()


def within_cluster_sum_of_squares(points: np.ndarray, segments: np.ndarray) -> float:
    clusters = [points[segments == segment] for segment in set(segments)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_segmentation_cost_is_close_to_best_k_means_restart(spark, larger):
    points, segments = segmented_points(spark, larger)
    rng, baseline_costs = np.random.default_rng(5), []
    for _ in range(25):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in set(labels)]
            )
        baseline_costs.append(within_cluster_sum_of_squares(points, labels))
    assert set(segments) == set(range(5))
    assert within_cluster_sum_of_squares(points, segments) <= 1.02 * min(baseline_costs)


def test_near_duplicate_patrons_leave_no_segment_empty(spark, tmp_path):
    debts = ["0", "0", "0.01", "0.03", "900", "901", "960"]
    source = write_tables(
        tmp_path, patron_record=[(n, Decimal(d)) for n, d in enumerate(debts)]
    )
    points, segments = segmented_points(spark, source)
    ranks = np.argsort(np.argsort(points[:, 3]))
    clusterings = [
        np.searchsorted(splits, ranks) for splits in itertools.combinations(range(6), 4)
    ]
    assert set(segments) == set(range(5))
    assert within_cluster_sum_of_squares(points, segments) <= 1.2 * min(
        within_cluster_sum_of_squares(points, labels) for labels in clusterings
    )


def validate_recommendations(rows, history: dict[int, set]) -> dict[int, list]:
    """Assert that recommendations are complete, distinct and unseen, and return them by patron."""
    recommendations = defaultdict(list)
    training_titles = set().union(*history.values())
    for row in sorted(rows, key=lambda row: row[:2]):
        recommendations[row.patron_id].append(row.bib_id)
        assert row.place == len(recommendations[row.patron_id])
    assert recommendations.keys() <= history.keys()
    for patron, seen in history.items():
        assert len(set(recommendations[patron]) & training_titles - seen) == len(
            recommendations[patron]
        )
        assert len(recommendations[patron]) == min(10, len(training_titles - seen))
    return recommendations


def peak_shuffle_bytes(spark, action) -> int:
    """Run ``action`` and return the peak disk usage of its shuffle files, in bytes."""
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    folders = [Path(folder.getPath()) for folder in manager.localDirs()]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in itertools.chain(
            *(folder.glob("*/shuffle_*.data") for folder in folders)
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    def poll_peak_usage(peak: int = 0) -> int:
        while not done.wait(0.05):
            peak = max(
                peak,
                sum(
                    size
                    for file, size in get_file_sizes().items()
                    if file not in existing_files
                ),
            )
        return peak

    existing_files = get_file_sizes()
    done = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        peak_future = pool.submit(poll_peak_usage)
        try:
            action()
        finally:
            done.set()
    return peak_future.result()


def test_segmentation_logs_when_max_passes_is_reached(spark, messy, caplog):
    models.patron_segments(spark, messy, max_passes=1)
    assert "max_passes=1" in caplog.text


def test_wait_forecast_matches_queue_simulation(spark, tmp_path):
    today = utc("2024-01-31")
    due_in = {12: 3, 13: -4, 14: -60, 15: 90}
    source = write_tables(
        tmp_path,
        item_record=[
            (10, "-"),
            (11, "!"),
            *[(item, "-") for item in due_in],
            (16, "m"),
            (17,),
        ],
        bib_record_item_record_link=[
            (1, item) for item in [10, 10, None, *range(11, 19)]
        ],
        checkout=[
            (7, item, today + timedelta(days), 1, 0, today + timedelta(days - 14))
            for item, days in due_in.items()
        ],
        hold_request=[
            *[
                (hold, 8, 1, "0", None, today - timedelta(50 - hold))
                for hold in range(11)
            ],
            *[
                (20, 8, 1, "t"),
                (21, 8, None, "0"),
                (22, 8, 15, "0"),
                (23, None, 14, "0"),
            ],
        ],
    )
    available_in = [0, 3, 7, 14, 90]
    expected = {22: (1, 92), 23: (0, None)}
    for hold in range(11):
        expected[hold] = (5, heapq.heapreplace(available_in, available_in[0] + 14) + 2)
    forecast = models.hold_wait_forecast(spark, source).collect()
    actual = sorted((row.hold_id, (row.copies, row.wait_days)) for row in forecast)
    assert actual == sorted(expected.items())


def test_wait_forecast_includes_copies_with_late_due_dates(spark, tmp_path):
    rng, today = random.Random(0), utc("2024-01-31")
    queues = {0: ([0] + [22] * 99, 100)}
    for bib in range(1, 40):
        queues[bib] = rng.choices(
            range(rng.choice([22, 200])), k=bib % 9 + 1
        ), rng.randint(1, 90)
    copies = [(bib, days) for bib, (due_in, _) in queues.items() for days in due_in]
    holds = [bib for bib, (_, length) in queues.items() for _ in range(length)]
    source = write_tables(
        tmp_path,
        item_record=[(item, "-") for item, _ in enumerate(copies, 100)],
        bib_record_item_record_link=[
            (bib, item) for item, (bib, _) in enumerate(copies, 100)
        ],
        checkout=[
            (7, item, today + timedelta(days), 1, 0, today + timedelta(days - 21))
            for item, (_, days) in enumerate(copies, 100)
        ],
        hold_request=[(hold, 8, bib, "0") for hold, bib in enumerate(holds)],
    )
    heaps = {bib: sorted(due_in) for bib, (due_in, _) in queues.items()}
    expected = [
        (len(heaps[b]), heapq.heapreplace(heaps[b], heaps[b][0] + 21) + 2)
        for b in holds
    ]
    forecast = sorted(models.hold_wait_forecast(spark, source).collect())
    assert [(row.copies, row.wait_days) for row in forecast] == expected
    assert expected[99] == (100, 24)


@pytest.mark.parametrize("dataset", ["messy", "empty"])
def test_wait_forecast_covers_all_waiting_holds_in_queue_order(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    forecast_df = models.hold_wait_forecast(spark, folder)
    waiting_sql = (
        f"SELECT hold_id, record_id, queue_position FROM ({HOLD_QUEUE_POSITIONS_SQL})"
    )
    assert_matches_sql(forecast_df.drop("copies", "wait_days"), waiting_sql, folder)
    queues_df = forecast_df.where("copies > 0").select(
        "record_id", "queue_position", "wait_days"
    )
    by_position = sorted(queues_df.collect())
    assert by_position == sorted(by_position, key=lambda row: (row[0], row[2], row[1]))
