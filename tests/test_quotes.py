"""Tests comparing hold wait quotes with hand-computed values and held-out filled holds."""

from datetime import timedelta

import pytest

from duebell.models import hold_wait_quotes
from tests.datasets import utc
from tests.helpers import sample_source

PLACED = utc("2023-06-01 09:00")


def filled(hold_id, record_id, wait_days):
    return hold_id, 7, record_id, "main", PLACED, PLACED + timedelta(days=wait_days)


def test_title_quote_shrinks_toward_library_mean(expect):
    # In log2(1 + wait) terms the training waits are 1 and 7, so the library mean is 4 and the
    # smoothed title means are 2 and 6. Each leave-one-out residual has magnitude 1.5.
    quick = (2, 3.0, 10.3)
    slow = (2, 63.0, 180.1)
    unknown = (0, 15.0, 44.3)
    expect(
        lambda spark, source: hold_wait_quotes(spark, source, prior_holds=1),
        [
            *[(hold, 31, 1.0, False, *quick) for hold in (1, 2)],
            *[(hold, 32, 127.0, False, *slow) for hold in (3, 4)],
            (5, 31, 900.0, True, *quick),
            (20, 32, None, False, *slow),
            (21, 33, None, False, *unknown),
            (22, None, None, False, *unknown),
        ],
        filled_hold=[
            *[
                filled(1, 31, 1),
                filled(2, 31, 1),
                filled(3, 32, 127),
                filled(4, 32, 127),
            ],
            *[filled(5, 31, 900), filled(6, 31, -1), (7, 7, 31)],
        ],
        hold_request=[
            (20, 7, 32, "0"),
            (21, 7, 33, "0"),
            (22, 7, None, "0"),
            (23, 7, 31, "b"),
        ],
    )


def test_quotes_are_null_without_filled_holds(expect):
    expected = [(20, 31, None, False, 0, None, None)]
    expect(hold_wait_quotes, expected, hold_request=[(20, 7, 31, "0")])


@pytest.mark.parametrize("confidence", [0.75, 0.9])
def test_quotes_beat_median_baseline_and_are_calibrated(spark, confidence):
    quotes_df = hold_wait_quotes(spark, sample_source("sf0.01"), confidence)
    held_out = quotes_df.where("held_out").toPandas()
    waits = held_out.wait_days
    assert (waits - held_out.usual_days).abs().mean() < 0.8 * (
        waits - waits.median()
    ).abs().mean()
    assert (waits <= held_out.latest_days).mean() == pytest.approx(confidence, abs=0.03)
