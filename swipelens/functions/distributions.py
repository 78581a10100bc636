"""Tail probabilities for significance tests, accurate to about nine decimal places."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    when,
)


def chi_square_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Compute P(X > statistic) using the power series of the lower incomplete gamma function."""
    shape, x = degrees_of_freedom / 2, statistic / 2
    # Beyond this distance from the mean, the tail probability is below 1e-17.
    cutoff = 12 * sqrt(shape) + 40
    term_indices = sequence(ceil(3 * cutoff), lit(1), lit(-1))
    series = aggregate(term_indices, lit(1.0), lambda acc, n: 1 + acc * x / (shape + n))
    cdf = exp(shape * log(x) - x - _log_gamma(shape + 1)) * series
    return (
        when(x <= 0, 1.0)
        .when(x > shape + cutoff, 0.0)
        .when(x.isNotNull(), greatest(1 - cdf, lit(0.0)))
    )


def normal_two_sided_tail(z: Column) -> Column:
    return chi_square_tail(z * z, lit(1))


def _log_gamma(x: Column, shift: int = 10) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at ``x + shift`` for accuracy."""
    y = x + shift
    correction = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    stirling = (y - 0.5) * log(y) - y + math.log(2 * math.pi) / 2 + correction
    return aggregate(lit(list(range(shift))), stirling, lambda acc, n: acc - log(x + n))
