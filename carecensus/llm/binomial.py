"""Exact binomial tail probabilities and confidence bounds."""

import math

import numpy as np


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return ``P(X <= successes)``. ``rate`` must be strictly between 0 and 1."""
    counts = np.arange(1, successes + 1)
    log_ratios = (
        np.log((trials - counts + 1) / counts) + math.log(rate) - math.log1p(-rate)
    )
    log_pmf = trials * math.log1p(-rate) + np.r_[0, np.cumsum(log_ratios)]
    return min(1.0, float(np.exp(log_pmf).sum()))


def clopper_pearson_upper(successes: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate where ``P(X <= successes) = alpha``."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high
