"""Estimate the session timeout from the log's inter-event gaps.

On a log scale, gaps are bimodal: within-session and between-session. A two-component Gaussian
mixture is fitted to them, and the timeout is the crossover point between the components.
"""

import math
import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit

from shoptrail.operators.bots import remove_bots
from shoptrail.operators.cleaning import clean
from shoptrail.operators.grids import single_row
from shoptrail.operators.ordered import hour_block, previous, with_previous
from shoptrail.rules import DEFAULT_RULES, Rules
from shoptrail.sources.scratch import Stored, materialize

logger = logging.getLogger(__name__)

MIN_DISTINCT_GAPS = 10

# Gaps are aggregated into this many bins, each under 0.001 wide on the log scale, so that fitting
# iterates over the bins instead of the full event log.
NUM_BINS = 20_000

MIN_STDDEV = 1e-3
MAX_ITERATIONS = 2_000
CONVERGENCE_TOLERANCE = 1e-7


class GaussianMixture(NamedTuple):
    """A two-component Gaussian mixture; each field is an array of shape (2, 1)."""

    weights: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def log_densities(self, values: np.ndarray | float) -> np.ndarray:
        """Return each component's weighted log density, up to a shared constant."""
        standardized = (values - self.means) / self.deviations
        return np.log(self.weights / self.deviations) - standardized**2 / 2


class Histogram(NamedTuple):
    """The count, mean and variance of the log gaps in each bin, in ascending bin order."""

    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def learn_session_timeout(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row with the gap count, mixture parameters and timeout, excluding flagged users.

    With too few distinct gaps, no model is fitted and the estimates are null. The timeout is also
    null if one component dominates the other at both means.
    """
    gap_counts = _count_log_gaps(remove_bots(clean(log, rules), rules))
    names = [
        "short_weight",
        "short_mean",
        "short_sd",
        "long_mean",
        "long_sd",
        "timeout_seconds",
    ]
    values = [None] * len(names)
    if gap_counts.rows >= MIN_DISTINCT_GAPS:
        mixture = fit_mixture(_build_histogram(gap_counts))
        (weight, _), (short_mean, long_mean), (short_sd, long_sd) = np.squeeze(
            mixture
        ).tolist()
        values = [
            weight,
            short_mean,
            short_sd,
            long_mean,
            long_sd,
            _crossover_seconds(mixture),
        ]
    estimates = {name: lit(value).cast("double") for name, value in zip(names, values)}
    return single_row(
        log.sparkSession, gaps=gap_counts.measured["pauses"] or 0
    ).withColumns(estimates)


def _count_log_gaps(df: DataFrame) -> Stored:
    """Count the gaps between each user's consecutive distinct timestamps, by log gap length."""
    timestamps = df.select("user_id", "timestamp")
    gap_counts = (
        with_previous(
            timestamps, ["user_id"], ["timestamp"], hour_block(), ["timestamp"]
        )
        .groupBy((col("timestamp") - previous("timestamp")).alias("pause"))
        .count()
        .dropna()
        .select(F.log("pause").alias("value"), "count")
    )
    return materialize(
        gap_counts,
        "pauses",
        pauses=F.sum("count"),
        span=F.max("value") - F.min("value"),
    )


def _build_histogram(gap_counts: Stored) -> Histogram:
    value, count = col("value"), col("count")
    mean = F.sum(value * count) / F.sum(count)
    variance = greatest(
        F.sum(value * value * count) / F.sum(count) - mean * mean, lit(0.0)
    )
    bins = gap_counts.frame.groupBy(
        floor(value / gap_counts.measured["span"] * NUM_BINS)
    )
    rows = sorted(bins.agg(F.sum(count), mean, variance).collect())
    return Histogram(*np.array(rows, dtype=float).T[1:])


def fit_mixture(histogram: Histogram) -> GaussianMixture:
    """Return the best of up to three expectation-maximization fits, components sorted by mean."""
    indices = np.arange(len(histogram.counts))
    cdf = np.cumsum(histogram.counts) / histogram.counts.sum()
    splits = np.searchsorted(cdf, [0.3, 0.6, 0.9]).clip(1, indices[-1])
    fits = [
        _run_em(histogram, np.array([indices < split, indices >= split]))
        for split in np.unique(splits)
    ]

    def score_fit(mixture: GaussianMixture) -> tuple[bool, float]:
        # Rank degenerate fits last: a component collapsed onto one value has unbounded likelihood.
        log_likelihood = histogram.counts @ np.logaddexp(
            *mixture.log_densities(histogram.means)
        )
        return mixture.deviations.min() > MIN_STDDEV, log_likelihood

    best_fit = max(fits, key=score_fit)
    return GaussianMixture(
        *(field[np.argsort(best_fit.means[:, 0])] for field in best_fit)
    )


def _run_em(histogram: Histogram, responsibilities: np.ndarray) -> GaussianMixture:
    """Run expectation-maximization until convergence, for at most ``MAX_ITERATIONS``."""
    mixture = _fit_components(histogram, responsibilities)
    for _ in range(MAX_ITERATIONS):
        log_densities = mixture.log_densities(histogram.means)
        responsibilities = np.exp(log_densities - np.logaddexp(*log_densities))
        previous_mixture = mixture
        mixture = _fit_components(histogram, responsibilities)
        if np.abs(np.subtract(mixture, previous_mixture)).max() < CONVERGENCE_TOLERANCE:
            return mixture
    logger.warning(
        "a fit of the pauses had not converged after %d steps", MAX_ITERATIONS
    )
    return mixture


def _fit_components(
    histogram: Histogram, responsibilities: np.ndarray
) -> GaussianMixture:
    weighted_counts = responsibilities * histogram.counts
    totals = weighted_counts.sum(axis=1, keepdims=True)
    means = (weighted_counts * histogram.means).sum(axis=1, keepdims=True) / totals
    squared_deviations = histogram.variances + (histogram.means - means) ** 2
    stddevs = np.sqrt(
        (weighted_counts * squared_deviations).sum(axis=1, keepdims=True) / totals
    )
    return GaussianMixture(totals / totals.sum(), means, stddevs.clip(MIN_STDDEV))


def _crossover_seconds(mixture: GaussianMixture) -> float | None:
    """Bisect between the two means to find the gap at which both components are equally likely."""

    def is_short_gap(value: float) -> bool:
        short_log_density, long_log_density = mixture.log_densities(value)[:, 0]
        return short_log_density > long_log_density

    low, high = mixture.means[:, 0]
    if not is_short_gap(low) or is_short_gap(high):
        return None
    while high - low > CONVERGENCE_TOLERANCE:
        middle = (low + high) / 2
        low, high = (middle, high) if is_short_gap(middle) else (low, middle)
    return math.exp(low)
