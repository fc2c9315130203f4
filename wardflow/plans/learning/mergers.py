"""Infer the successors of providers that stopped reporting.

A *loss* is a provider's typical attendance volume, dated the month after its last report. A *gain* is a
sustained step increase in a provider's attendances, or the initial attendances of a new code. Losses and gains
in the same feed and month are grouped by blocking key. A block counts as a transfer if its gains match
its losses in size and one side has a single provider. Many-to-many blocks are ambiguous,
so providers are never compared pairwise.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.measures import median_of_sorted
from wardflow.functions.periods import month_number, month_start
from wardflow.functions.text import ascii_lower
from wardflow.operators.joins import lookup_join
from wardflow.operators.versions import get_latest_records
from wardflow.plans.model.monthly import figure, get_latest_returns
from wardflow.plans.model.staging import read_cleaned
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

PROVIDER_MERGERS = "provider_mergers"

LEVEL_MONTHS = 6
MIN_LEVEL_MONTHS = 3
# A provider has stopped reporting once it has been absent from its feed for this many months.
MIN_NON_REPORTING_MONTHS = 3
# Minimum increase relative to the earlier level, set above month-to-month seasonal variation.
MIN_STEP = 0.2
# Gains match losses if neither exceeds the other by more than this factor.
SIZE_TOLERANCE = 1.4
# Maximum reporting gap, in months, when matching a new code to a predecessor with the same name.
MAX_MISSED_MONTHS = 4


class _BlockingRule(NamedTuple):
    evidence: str
    shared: str
    missed_months: int = 0


# Blocking rules, strongest evidence first. Sizes are bucketed by powers of 2; the second,
# offset set of buckets matches similar sizes that fall on either side of a boundary in the first.
_SIZE_BANDS = ("string(floor(log2(size)))", "string(floor(log2(size) + 0.5))")
_BLOCKING_RULES = (
    *(
        _BlockingRule("name", "name", gap_months)
        for gap_months in range(MAX_MISSED_MONTHS + 1)
    ),
    *(
        _BlockingRule("region and size", f"concat(region, '/', {band})")
        for band in _SIZE_BANDS
    ),
    _BlockingRule("region", "region"),
    *(_BlockingRule("size", band) for band in _SIZE_BANDS),
    _BlockingRule("feed", "''"),
)
# Size and timing alone can falsely match a closure to an unrelated opening elsewhere.
_CONFIRMING_EVIDENCE = ("name", "region and size", "region")
_BLOCK_KEY = ["feed_id", "loss_month", "strength", "evidence", "shared"]


def detect_losses_and_gains(returns_df: DataFrame) -> DataFrame:
    """Return each provider's gain events and end-of-series loss event, with their ``month`` and ``size``."""
    provider_window = Window.partitionBy("org_code").orderBy("month")

    def collect_sorted_attendances(start: int, end: int) -> Column:
        return F.sort_array(
            F.collect_list("attendances").over(provider_window.rowsBetween(start, end))
        )

    window_columns = {
        "earlier": collect_sorted_attendances(-LEVEL_MONTHS, -1),
        "onward": collect_sorted_attendances(0, LEVEL_MONTHS - 1),
        "previous": F.lag("attendances", 1, 0).over(provider_window),
    }
    levels_df = (
        returns_df.where("attendances > 0")
        .withColumn("month", month_number())
        .withColumns(window_columns)
        .withColumn("recent", F.expr("sort_array(array_append(earlier, attendances))"))
        .withColumns(
            {
                f"{span}_level": median_of_sorted(span)
                for span in ("earlier", "onward", "recent")
            }
        )
        .withColumn("step", F.expr("onward_level - coalesce(earlier_level, 0)"))
    )
    # Most of the increase from the old level to the new one must occur in the current month.
    is_step_increase_sql = f"""size(earlier) >= {MIN_LEVEL_MONTHS} AND step > {MIN_STEP} * earlier_level
        AND abs(previous - earlier_level) < step / 3 AND abs(attendances - onward_level) < step / 3
        AND attendances - previous > 0.7 * step"""
    gain_sql = f"if(size(onward) >= {MIN_LEVEL_MONTHS} AND (size(earlier) = 0 OR {is_step_increase_sql}), step, NULL)"
    events_sql = f"stack(2, false, month, {gain_sql}, true, month + 1, if(size(onward) = 1, recent_level, NULL))"
    return (
        levels_df.selectExpr(
            "feed_id",
            "org_code",
            "org_name",
            "parent_org",
            "size(earlier) = 0 AS is_new",
            f"size(earlier) + size(onward) >= {MIN_LEVEL_MONTHS} AS is_established",
            f"{events_sql} AS (is_loss, month, size)",
        )
        .where("size IS NOT NULL")
        .withColumn("name", F.nullif(ascii_lower(F.trim("org_name")), F.lit("")))
        .withColumn("region", F.nullif(ascii_lower(F.trim("parent_org")), F.lit("")))
        .drop("org_name", "parent_org")
    )


def match_transfers(events_df: DataFrame) -> DataFrame:
    """Match losses to gains, returning one row per discontinued ``org_code`` and ``successor_code``."""
    blocks_sql = ", ".join(
        f"{-rank}, '{rule.evidence}', {rule.shared}, if(is_loss, month, month - {rule.missed_months})"
        for rank, rule in enumerate(_BLOCKING_RULES)
    )
    candidates_df = events_df.selectExpr(
        "*",
        f"stack({len(_BLOCKING_RULES)}, {blocks_sql}) AS (strength, evidence, shared, loss_month)",
    )
    eligible_df = candidates_df.where(
        "shared IS NOT NULL AND (is_established OR evidence = 'name')"
    )
    balanced_df = _filter_balanced_blocks(
        eligible_df.drop("name", "region", "is_established")
    )
    # Keep each event only in its strongest block, then recheck that the remaining events still balance.
    strongest_df = get_latest_records(
        balanced_df.drop("losses", "gains", "gained"),
        ["org_code", "is_loss", "month"],
        ["strength"],
    )
    matched_df = materialize(_filter_balanced_blocks(materialize(strongest_df)))

    gains_df = matched_df.where("NOT is_loss").selectExpr(
        *_BLOCK_KEY, "org_code AS successor_code", "size / gained AS share", "is_new"
    )
    kind_sql = "CASE WHEN gains > 1 THEN 'split' WHEN is_new AND losses = 1 THEN 'recoded' ELSE 'merged' END AS kind"
    links_df = matched_df.where("is_loss").drop("is_new").join(gains_df, _BLOCK_KEY)
    return links_df.selectExpr(
        "org_code", "successor_code", "share", kind_sql, "evidence"
    )


def _filter_balanced_blocks(candidates_df: DataFrame) -> DataFrame:
    balanced_blocks_df = (
        candidates_df.groupBy(*_BLOCK_KEY)
        .agg(
            F.expr("count_if(is_loss) AS losses"),
            F.expr("count_if(NOT is_loss) AS gains"),
            F.expr("sum(size) FILTER (WHERE is_loss) AS lost"),
            F.expr("sum(size) FILTER (WHERE NOT is_loss) AS gained"),
        )
        .where(
            f"least(losses, gains) = 1 AND greatest(lost, gained) <= {SIZE_TOLERANCE} * least(lost, gained)"
        )
    )
    return lookup_join(candidates_df, balanced_blocks_df.drop("lost"), _BLOCK_KEY)


def detect_provider_mergers(cleaned_df: DataFrame) -> DataFrame:
    """Return each provider that stopped reporting, with its successors and their ``share`` of its patients.

    ``kind`` is ``merged``, ``split``, ``recoded`` (replaced by a single new code) or ``closed`` (no successor).
    ``evidence`` names the attributes that matched. A provider's shares sum to 1.
    A link is ``confirmed`` by a matching name or region; any other link is only a candidate for manual review.
    A code seen only once or twice is probably a typo, and is excluded unless it has a successor with the same name.
    """
    returns_df = get_latest_returns(
        cleaned_df, "feed_id", "parent_org", "org_name", figure("attendances")
    )
    events_df = materialize(detect_losses_and_gains(returns_df))
    feed_ends_df = events_df.groupBy("feed_id").agg(F.max("month").alias("feed_end"))
    eligible_df = (
        lookup_join(events_df, feed_ends_df, ["feed_id"])
        .where(f"month <= feed_end - {MIN_NON_REPORTING_MONTHS}")
        .drop("feed_end")
    )
    return (
        eligible_df.where("is_loss")
        .join(match_transfers(eligible_df), "org_code", "left")
        .where("is_established OR successor_code IS NOT NULL")
        .select(
            "org_code",
            month_start("month - 1").alias("last_month"),
            F.col("size").alias("usual_attendances"),
            F.coalesce("kind", F.lit("closed")).alias("kind"),
            "successor_code",
            "share",
            "evidence",
            F.col("evidence").isin(*_CONFIRMING_EVIDENCE).alias("confirmed"),
        )
    )


def infer_provider_mergers(
    spark: SparkSession, data_dir: str | None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the ``provider_mergers`` table with the inferred successors of providers that stopped reporting.

    Returns one row per discontinued provider and successor. Links are inferred from names and sizes, and each
    records its ``evidence``. ``restate_merged_history`` applies those that are ``confirmed``.
    """
    mergers_df = detect_provider_mergers(read_cleaned(spark, data_dir, warehouse))
    return (warehouse or Warehouse.scratch(spark)).store(PROVIDER_MERGERS, mergers_df)
