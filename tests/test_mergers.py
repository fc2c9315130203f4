"""Tests that mergers injected into noisy synthetic time series are detected without false positives."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support import make_return, add_rows, month, to_sorted_rows
from wardflow.plans.learning.mergers import PROVIDER_MERGERS
from wardflow.plans.learning.restatement import restate_merged_history

# Baseline attendances per provider, keyed by start month; 0 means the provider does not report.
_PROVIDER_LEVELS = {
    "ABSORBED": {0: 2000, 12: 0},
    "ABSORBER": {0: 3000, 12: 5000, 28: 0},
    "RECODED": {28: 5000},
    "DIVIDED": {0: 9000, 20: 0},
    "TAKES A THIRD": {0: 2500, 20: 5500},
    "TAKES THE REST": {0: 4000, 20: 10000},
    "CLOSED": {0: 700, 16: 0},
    "OPENS TOO LARGE": {16: 8000},
    "STEADY": {0: 2000},
    "MERELY LATE": {0: 1000, 39: 0},
    "steady": {16: 8000, 17: 0},
    "SAME NAME 1": {0: 300, 7: 0},
    "SAME NAME 2": {9: 300},
}


def _make_merger_returns() -> list[dict]:
    rng, rows = random.Random(1), []
    for code, levels in _PROVIDER_LEVELS.items():
        level = 0
        for period in range(40):
            if level := levels.get(period, level):
                multiplier = (
                    1 + 0.05 * math.sin(period * math.pi / 6) + rng.gauss(0, 0.02)
                )
                rows.append(
                    make_return(
                        code,
                        period,
                        round(level * multiplier),
                        org_name=code.rstrip("12"),
                    )
                )
    return rows


def test_detects_injected_mergers_and_restates_history_transitively(
    spark, tmp_path, warehouse
):
    restated_df = restate_merged_history(
        spark, add_rows(tmp_path / "data", ae_returns=_make_merger_returns()), warehouse
    )
    assert to_sorted_rows(
        warehouse.read(PROVIDER_MERGERS), "org_code", "kind", "successor_code", "share"
    ) == [
        ("ABSORBED", "merged", "ABSORBER", 1),
        ("ABSORBER", "recoded", "RECODED", 1),
        ("CLOSED", "closed", None, None),
        ("DIVIDED", "split", "TAKES A THIRD", pytest.approx(1 / 3, abs=0.05)),
        ("DIVIDED", "split", "TAKES THE REST", pytest.approx(2 / 3, abs=0.05)),
        ("SAME NAME 1", "recoded", "SAME NAME 2", 1),
    ]
    first_month = dict(
        to_sorted_rows(
            restated_df.where(F.col("period_date") == month(0)),
            "org_code",
            "attendances",
        )
    )
    current_levels = {
        "RECODED": 5000,
        "TAKES A THIRD": 5500,
        "TAKES THE REST": 10000,
        "SAME NAME 2": 300,
    }
    assert first_month == pytest.approx(
        current_levels | {"STEADY": 2000, "CLOSED": 700, "MERELY LATE": 1000}, rel=0.1
    )


def test_matches_on_size_and_timing_alone_remain_unconfirmed(
    spark, tmp_path, warehouse
):
    rows = []
    for feed in range(20):
        size, region = 500 + 100 * feed, "SOUTH" if feed % 2 else "NORTH "
        rows += [
            make_return(f"CLOSES {feed}", period, size, feed_id=feed)
            for period in range(8)
        ]
        new_provider_kwargs = {
            "attendances": size * 5 // 4,
            "feed_id": feed,
            "parent_org": region,
        }
        rows += [
            make_return(f"OPENS {feed}", period, **new_provider_kwargs)
            for period in range(8, 16)
        ]
    restated_df = restate_merged_history(
        spark, add_rows(tmp_path / "data", ae_returns=rows), warehouse
    )
    confirmed_by_successor = dict(
        to_sorted_rows(warehouse.read(PROVIDER_MERGERS), "successor_code", "confirmed")
    )
    assert confirmed_by_successor == {
        f"OPENS {feed}": feed % 2 == 0 for feed in range(20)
    }
    restated_successors = {
        code
        for (code,) in to_sorted_rows(
            restated_df.where("inherited_attendances > 0"), "org_code"
        )
    }
    assert restated_successors == {
        code for code, confirmed in confirmed_by_successor.items() if confirmed
    }
