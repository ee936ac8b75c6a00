"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

Implements FAST-MCD (Rousseeuw and Van Driessen, 1999). A concentration step (C-step) selects the
fraction of points nearest under the current estimate and uses their mean and covariance as the
next estimate, which never increases the determinant. Multiple initializations are refined on a
small sample of each group, and the best is then refined on the full group. Those steps aggregate
over narrow distance bins (``shell``), so no full group is ever sorted or collected.

As in the regularized estimator of Boudt et al. (2020), a floor is added to each variance. Without
it, a feature that is 0 for most points would make the covariance singular.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.frames import hash_fraction, materialize
from tallyshelf.operators.joins import lookup

_ESTIMATE_SCHEMA = (
    "group string, center array<double>, whitening array<double>, log_det double"
)
_SUBSET_POINTS = 600
_RANDOM_STARTS = 12
_SHELLS_PER_DOUBLING = 8

# Iteration stops when no group's log-determinant decreases by more than this.
_TOLERANCE = 0.02


def fit_mcd(
    points: DataFrame, min_stddevs: Sequence[float], *, share: float = 0.75
) -> DataFrame:
    """Return each ``group``'s ``center``, row-major ``whitening`` matrix, ``log_det`` and ``size``.

    ``points`` should be materialized, with a string ``group`` and an array ``point`` column.
    ``min_stddevs`` holds each feature's minimum standard deviation, and ``share`` is the support
    fraction: the proportion of each group that its estimate must cover.
    """
    model = _ConcentrationSteps(np.asarray(min_stddevs, float), share)
    sample_key = hash_fraction("point")
    sizes = points.groupBy("group").agg(
        F.count("*").alias("size"), F.min(sample_key).alias("least")
    )
    subsets = lookup(points, materialize(sizes, "group_sizes"), ["group"], "inner")
    subsets = subsets.filter(
        (sample_key - F.col("least")) * F.col("size") < _SUBSET_POINTS
    ).distinct()
    estimates = subsets.groupBy("group").applyInArrow(
        lambda group: model.start(group), _ESTIMATE_SCHEMA
    )
    estimates = materialize(estimates, "estimates")

    n_features = len(min_stddevs)
    terms = [F.lit(1.0), *(F.col("point")[i] for i in range(n_features))]
    moments = F.array(
        *(F.sum(terms[i] * terms[j]) for i, j in zip(*np.tril_indices(n_features + 1)))
    )
    distance_bin = F.floor(
        F.log2(1 + squared_mahalanobis_distance(n_features)) * _SHELLS_PER_DOUBLING
    ).alias("shell")
    while True:
        bins = lookup(points, estimates, ["group"], "inner").groupBy(
            "group", "log_det", distance_bin
        )
        bins = bins.agg(moments.alias("moments")).groupBy("group")
        schema = f"{_ESTIMATE_SCHEMA}, size double, fall double"
        updated = materialize(
            bins.applyInArrow(lambda group: model.step(group), schema), "estimates"
        )
        estimates = updated.drop("fall")
        if updated.filter(F.col("fall") > _TOLERANCE).count() == 0:
            return estimates


def shrink_estimates(
    estimates: DataFrame, target_group: str, prior_size: float
) -> DataFrame:
    """Shrink each group's ``center`` and ``whitening`` toward those of ``target_group``.

    Estimates from small groups are unreliable. A group's own estimate is weighted by
    ``size**2 / (size**2 + prior_size**2)``, for both the center and the covariance.
    """
    target = estimates.filter(F.col("group") == target_group).first()

    def to_covariances(whitenings: list[list[float]]) -> np.ndarray:
        factors = np.linalg.inv(
            np.reshape(whitenings, (-1, len(target.center), len(target.center)))
        )
        return factors @ factors.mT

    def shrink_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.to_pydict()
            weight = 1 / (1 + (prior_size / np.array(columns["size"])[:, None]) ** 2)
            center = weight * columns["center"] + (1 - weight) * target.center
            target_cov = to_covariances([target.whitening])
            covariance = target_cov + weight[..., None] * (
                to_covariances(columns["whitening"]) - target_cov
            )
            whitening = np.linalg.inv(np.linalg.cholesky(covariance)).reshape(
                len(center), -1
            )
            yield pa.record_batch(
                [batch["group"], [*center], [*whitening]], schema.names
            )

    schema = estimates.select("group", "center", "whitening").schema
    return materialize(estimates.mapInArrow(shrink_batches, schema), "estimates")


def squared_mahalanobis_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` given ``center`` and ``whitening``."""
    terms = (
        " + ".join(
            f"whitening[{i * n_features + j}] * (point[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_features)
    )
    return F.expr(" + ".join(f"power({term}, 2)" for term in terms))


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 200
    for _ in range(60):
        middle = (low + high) / 2
        is_below = _chi_squared_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    powers = (shape + n for n in range(int(2 * x) + 50))
    return sum(math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in powers)


class _ConcentrationSteps:
    """FAST-MCD C-steps. Moments are sums of the outer product of (1, point) with itself."""

    def __init__(self, min_stddevs: np.ndarray, share: float):
        self._floor = np.diag(min_stddevs**2)
        self._share = share
        # Consistency correction: the nearest fraction of a normal sample underestimates the
        # covariance by this factor.
        cutoff = chi_squared_quantile(share, len(min_stddevs))
        self._widening = share / _chi_squared_cdf(cutoff, len(min_stddevs) + 2)

    def start(self, subset: pa.Table) -> pa.Table:
        """Return a subset's best estimate over median and random-simplex initializations."""
        points = np.array(sorted(subset["point"].to_pylist()))
        augmented = np.column_stack([np.ones(len(points)), points])
        n_support = math.ceil(self._share * len(points))
        rng = np.random.default_rng(0)
        deviations = np.abs(points - np.median(points, axis=0))
        scales = np.median(deviations, axis=0) + np.sqrt(self._floor.diagonal())
        starts = [np.argsort(np.square(deviations / scales).sum(axis=1))[:n_support]]
        n_vertices = augmented.shape[1]
        starts += [
            rng.permutation(len(points))[:n_vertices] for _ in range(_RANDOM_STARTS)
        ]

        def run_c_steps(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
            center, whitening, _ = self._estimate(
                augmented[indices].T @ augmented[indices]
            )
            prev_log_det = math.inf
            while True:
                distances = np.square((points - center) @ whitening.T).sum(axis=1)
                support = augmented[
                    np.argpartition(distances, n_support - 1)[:n_support]
                ]
                center, whitening, log_det = self._estimate(support.T @ support)
                if prev_log_det - log_det < _TOLERANCE / 10:
                    return center, whitening, log_det
                prev_log_det = log_det

        return self._row(
            subset, *min(map(run_c_steps, starts), key=lambda estimate: estimate[2])
        )

    def step(self, bins: pa.Table) -> pa.Table:
        """Run one C-step on a group's nearest distance bins, prorating the boundary bin."""
        moments = np.array(bins.sort_by("shell")["moments"].to_pylist())
        counts = moments[:, 0]
        remaining_support = math.ceil(self._share * counts.sum()) - (
            np.cumsum(counts) - counts
        )
        lower = np.zeros((len(self._floor) + 1,) * 2)
        lower[np.tril_indices(len(lower))] = (
            np.clip(remaining_support / counts, 0, 1) @ moments
        )
        center, whitening, log_det = self._estimate(lower + np.tril(lower, -1).T)
        improvement = bins["log_det"][0].as_py() - log_det
        row = self._row(bins, center, whitening, log_det)
        return row.append_column("size", [[counts.sum()]]).append_column(
            "fall", [[improvement]]
        )

    def _estimate(self, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        center = moments[0, 1:] / moments[0, 0]
        covariance = moments[1:, 1:] / moments[0, 0] - np.outer(center, center)
        factor = np.linalg.cholesky(self._widening * covariance + self._floor)
        return center, np.linalg.inv(factor), 2 * float(np.log(factor.diagonal()).sum())

    @staticmethod
    def _row(
        rows: pa.Table, center: np.ndarray, whitening: np.ndarray, log_det: float
    ) -> pa.Table:
        estimate = {
            "center": [center],
            "whitening": [whitening.ravel()],
            "log_det": [log_det],
        }
        return pa.table({"group": rows["group"][:1], **estimate})
