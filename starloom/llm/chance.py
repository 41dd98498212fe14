"""Threshold selection for counts of independent hash collisions."""

import numpy as np


def binomial_quantile(trials: int, probability: float, alpha: float) -> int:
    """Return the largest success count ``k`` such that ``P(X < k) <= alpha``."""
    if probability >= 1:
        return trials
    counts = np.arange(trials + 1)
    log_factorials = np.cumsum(np.log(np.maximum(counts, 1)))
    log_binom_coeffs = log_factorials[-1] - log_factorials - log_factorials[::-1]
    pmf = np.exp(
        log_binom_coeffs
        + counts * np.log(probability)
        + counts[::-1] * np.log1p(-probability)
    )
    return int(np.searchsorted(np.cumsum(pmf), alpha, "right"))
