"""Quality filtering: fixed base rules, followed by robust outlier detection per language and source.

Each text is mapped to a feature vector of transformed statistics. The baseline for a language and source is the
minimum covariance determinant (MCD) estimate of its vectors, which is robust as long as low-quality texts are a
minority. Texts with a large Mahalanobis distance are rejected.

To fit a source of any size on all its rows, the rows are hash-partitioned into blocks. An MCD subset is found per
block, and the inlier moments are summed across blocks, similar to De Ketelaere et al., "Real-time outlier
detection for large datasets by RT-DetMCD" (2020). Only the feature vectors are shuffled, never the texts.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import map_groups
from wardflow.llm.columns import pack_rows, unpack_rows
from wardflow.llm.mcd import McdEstimator, chi_square_quantile
from wardflow.llm.text_statistics import STATISTICS, text_statistics
from wardflow.operators.joins import LookupTable, lookup_join
from wardflow.sources.scratch import materialize

# Maps each feature expression to its resolution. The arcsine square root stabilises the variance of a proportion.
_FEATURES = {
    "ln(word_chars / n_words)": 0.10,
    "asin(sqrt(n_letters / word_chars))": 0.10,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "ln(1 + n_symbols / n_words)": 0.03,
    "asin(sqrt(n_dup_lines / n_words))": 0.06,
    "asin(sqrt(n_repeat_words / n_words))": 0.20,
    "asin(sqrt(n_stutters / n_words))": 0.07,
}
_DEGREES_OF_FREEDOM = len(_FEATURES)

_MIN_WORDS, _MAX_REPEATED_PERCENT = 20, 30


@dataclass(frozen=True)
class QualityRules:
    """Scores and filters documents by their ``text``, ``lang`` and ``source``.

    A text fails the base rules if it has under 20 words or over 30% repeated words. It then gets a null distance and
    is excluded from fitting. Other texts are kept up to the distance threshold that normally distributed data exceeds
    with probability ``false_alarm_rate``. Each estimate is fitted on the ``support`` fraction of its group, so a source
    dominated by one kind of low-quality text needs a dedicated rule.

    Feature vectors are deduplicated so that copies can't bias the estimate. A language and source with fewer than
    ``min_group_size`` distinct vectors falls back to its language, then to the corpus; if that is also too small, the
    distance is null and the text is kept. Null is treated as a regular language or source, and null or empty texts
    fail the base rules. Every row is assessed, including duplicates, and empty input produces empty output.
    """

    support: float = 0.6
    false_alarm_rate: float = 1e-5
    min_group_size: int = 50
    block_size: int = 1000

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with ``text`` replaced by the ``STATISTICS``, ``base_failed``, ``distance`` and ``kept``."""
        scored_df = self._judge(
            _compute_statistics(docs).withColumn("row", F.col("row").dropFields("text"))
        )
        return unpack_rows(
            scored_df,
            **{
                name: F.col(name)
                for name in (*STATISTICS, "base_failed", "distance", "kept")
            },
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass the quality checks, unchanged."""
        return unpack_rows(self._judge(_compute_statistics(docs)).where("kept"))

    def _judge(self, stats_df: DataFrame) -> DataFrame:
        stats_df = materialize(stats_df).withColumn(
            "vector", F.when(~F.col("base_failed"), _feature_vector())
        )
        estimates_df = self._estimate(
            stats_df.where(~F.col("base_failed")).select("lang", "source", "vector")
        )
        max_distance = math.sqrt(
            chi_square_quantile(1 - self.false_alarm_rate, _DEGREES_OF_FREEDOM)
        )
        return (
            LookupTable(estimates_df, ["lang", "source"])
            .join(stats_df, "left")
            .withColumn("distance", _mahalanobis_distance())
            .withColumn(
                "kept",
                ~F.col("base_failed")
                & F.coalesce(F.col("distance") <= max_distance, F.lit(True)),
            )
        )

    def _estimate(self, vectors_df: DataFrame) -> DataFrame:
        """Estimate the ``centre`` and ``whitening`` matrix used to score each ``(lang, source)``."""
        vectors_df = materialize(vectors_df.distinct())
        groups_df = _explode_pools(vectors_df.groupBy("lang", "source").count())
        pools_df = (
            groups_df.groupBy("pool")
            .agg(F.sum("count").alias("size"))
            .where(F.col("size") >= self.min_group_size)
        )
        assignments_df = materialize(
            lookup_join(groups_df, pools_df, ["pool"])
            .groupBy("lang", "source")
            .agg(*(F.min_by(name, "level").alias(name) for name in ("pool", "size")))
        )
        block_id = F.pmod(F.xxhash64("vector"), F.ceil(F.col("size") / self.block_size))
        blocks_df = (
            LookupTable(assignments_df.select("pool", "size").distinct(), ["pool"])
            .join(_explode_pools(vectors_df))
            .select(F.xxhash64("pool", block_id).alias("block"), "pool", "vector")
        )
        estimates_df = _fit_pools(
            blocks_df, McdEstimator(np.array(list(_FEATURES.values())), self.support)
        )
        return lookup_join(assignments_df, estimates_df, ["pool"]).select(
            "lang", "source", "centre", "whitening"
        )


def _compute_statistics(docs: DataFrame) -> DataFrame:
    packed_df = pack_rows(
        docs, lang=F.col("lang"), source=F.col("source"), counts=text_statistics("text")
    )
    failure_condition = f"n_words < {_MIN_WORDS} OR 100 * n_repeat_words > {_MAX_REPEATED_PERCENT} * n_words"
    return packed_df.select("row", "lang", "source", "counts.*").withColumn(
        "base_failed", F.expr(failure_condition)
    )


def _feature_vector() -> Column:
    return F.array(*map(F.expr, _FEATURES))


def _explode_pools(df: DataFrame) -> DataFrame:
    """Explode each row into three pools by ``level``: language and source (0), language (1) and corpus (2)."""
    grouping_sets = (("lang", "source"), ("lang",), ())
    pool_ids = (
        F.xxhash64(F.lit(len(keys)), *keys, *map(F.isnull, keys))
        for keys in grouping_sets
    )
    return df.select("*", F.posexplode(F.array(*pool_ids)).alias("level", "pool"))


def _fit_pools(blocks_df: DataFrame, mcd: McdEstimator) -> DataFrame:
    """Fit each pool's ``centre`` and ``whitening`` matrix from the summed inlier moments of its blocks.

    Prepending a 1 to each vector lets a single Gram matrix hold the count, the sums and the second moments.
    """
    augmented_dim = _DEGREES_OF_FREEDOM + 1

    def compute_moments(block: pa.RecordBatch) -> pa.RecordBatch:
        rows = block["vector"].flatten().to_numpy().reshape(-1, _DEGREES_OF_FREEDOM)
        inliers = np.insert(mcd.inliers(rows[np.lexsort(rows.T)]), 0, 1.0, axis=1)
        return pa.record_batch(
            {"pool": block["pool"][:1], "moments": [(inliers.T @ inliers).ravel()]}
        )

    def fit_from_moments(totals: pa.Array) -> pa.Array:
        matrices = totals.flatten().to_numpy().reshape(-1, augmented_dim, augmented_dim)
        estimates = (
            mcd.whitening(matrix[0, 0], matrix[0, 1:], matrix[1:, 1:])
            for matrix in matrices
        )
        return pa.array(
            [
                {"centre": centre, "whitening": whitening.ravel()}
                for centre, whitening in estimates
            ]
        )

    block_moments_df = map_groups(
        blocks_df, "block", compute_moments, "pool bigint, moments array<double>"
    )
    sums = F.expr(
        f"array({', '.join(f'sum(moments[{i}])' for i in range(augmented_dim**2))}) AS totals"
    )
    fit_col = F.arrow_udf(
        fit_from_moments, "centre array<double>, whitening array<double>"
    )("totals")
    return (
        block_moments_df.groupBy("pool")
        .agg(sums)
        .select("pool", fit_col.alias("fit"))
        .select("pool", "fit.*")
    )


def _mahalanobis_distance() -> Column:
    """Compute the L2 norm of ``whitening @ (vector - centre)``. The matrix is lower triangular and row-major."""
    components = (
        " + ".join(
            f"whitening[{i * _DEGREES_OF_FREEDOM + j}] * (vector[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(_DEGREES_OF_FREEDOM)
    )
    return F.expr(
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
    )
