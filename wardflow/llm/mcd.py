"""Minimum covariance determinant (MCD) estimation for one block of rows (Rousseeuw and Van Driessen, 1999)."""

import math

import numpy as np

_RANDOM_STARTS = 8
# Rows within this quantile of the raw estimate are included in the reweighted estimate.
_REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    terms = (
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(int(value) + 60)
    )
    return math.fsum(terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


class McdEstimator:
    """Robust covariance estimator that fits the ``support`` fraction of each block of rows.

    Some statistics are exactly 0 for most clean texts, which would make the covariance singular and give any other
    value an infinite distance. To regularise it, the squared ``resolutions`` (the difference considered negligible in
    each column) are added to the diagonal.
    """

    def __init__(self, resolutions: np.ndarray, support: float):
        if not 0.5 <= support < 1:
            raise ValueError("support must be at least 0.5 and below 1.")
        dof = len(resolutions)
        self._floor = np.diag(np.square(resolutions))
        self._support = support
        self._inlier_distance = chi_square_quantile(_REWEIGHTING_QUANTILE, dof)
        # Consistency factors that correct for the lower variance of a truncated normal distribution.
        self._raw_factor, self._final_factor = (
            fraction / chi_square_cdf(chi_square_quantile(fraction, dof), dof + 2)
            for fraction in (support, _REWEIGHTING_QUANTILE)
        )

    def inliers(self, rows: np.ndarray) -> np.ndarray:
        """Return the inliers under the raw MCD estimate. Their moments give the reweighted estimate."""
        return rows[
            self._distances(rows, rows[self.tightest_subset(rows)])[0]
            <= self._inlier_distance
        ]

    def tightest_subset(self, rows: np.ndarray) -> np.ndarray:
        """Run C-steps from the median and from random subsets, and return the lowest-determinant subset's indices."""
        subset_size = math.ceil(self._support * len(rows))
        n_features = rows.shape[1]
        rng = np.random.default_rng(0)
        starts = [
            np.median(rows, axis=0, keepdims=True),
            *rng.choice(rows, (_RANDOM_STARTS, n_features + 1)),
        ]
        return min(
            (self._concentrate(rows, start, subset_size) for start in starts),
            key=lambda result: result[0],
        )[1]

    def whitening(
        self, count: int, sums: np.ndarray, cross_products: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the mean and whitening matrix from the inliers' moments.

        After whitening, Euclidean distance equals Mahalanobis distance.
        """
        centre = sums / count
        covariance = (
            self._final_factor * (cross_products / count - np.outer(centre, centre))
            + self._floor
        )
        return centre, np.linalg.inv(np.linalg.cholesky(covariance))

    def log_determinant(self, subset: np.ndarray) -> float:
        return self._distances(subset, subset)[1]

    def _concentrate(
        self, rows: np.ndarray, initial_subset: np.ndarray, subset_size: int
    ) -> tuple[float, np.ndarray]:
        """Run C-steps: replace the subset with its ``subset_size`` nearest rows while the determinant decreases."""
        distances = self._distances(rows, initial_subset)[0]
        best = (math.inf, None)
        while True:
            subset_indices = np.sort(
                np.argpartition(distances, subset_size - 1)[:subset_size]
            )
            distances, log_det = self._distances(rows, rows[subset_indices])
            if log_det >= best[0]:
                return best
            best = log_det, subset_indices

    def _distances(
        self, rows: np.ndarray, subset: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return squared Mahalanobis distances of ``rows`` from ``subset``, and its covariance's log determinant."""
        centre = subset.mean(axis=0)
        deviations = subset - centre
        cholesky_factor = np.linalg.cholesky(
            self._raw_factor * deviations.T @ deviations / len(subset) + self._floor
        )
        whitened = (rows - centre) @ np.linalg.inv(cholesky_factor).T
        return (
            np.einsum("ij,ij->i", whitened, whitened),
            2 * np.log(np.diag(cholesky_factor)).sum(),
        )
