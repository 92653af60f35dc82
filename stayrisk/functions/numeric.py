"""Power transforms, the normal distribution and the logistic link."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayrisk.functions.conditions import as_flag

DECISION_THRESHOLD = 0.5

# Acklam's rational approximation of the normal quantile (relative error below 1.2e-9), highest power first.
_CENTRE_NUMERATOR = (
    -39.69683028665376,
    220.9460984245205,
    -275.9285104469687,
    138.3577518672690,
    -30.66479806614716,
    2.506628277459239,
)
_CENTRE_DENOMINATOR = (
    -54.47609879822406,
    161.5858368580409,
    -155.6989798598866,
    66.80131188771972,
    -13.28068155288572,
    1.0,
)
_TAIL_NUMERATOR = (
    -0.007784894002430293,
    -0.3223964580411365,
    -2.400758277161838,
    -2.549732539343734,
    4.374664141464968,
    2.938163982698783,
)
_TAIL_DENOMINATOR = (
    0.007784695709041462,
    0.3224671290700398,
    2.445134137142996,
    3.754408661907416,
    1.0,
)
_TAIL_PROBABILITY = 0.02425


def boxcox1p(value: Column, exponent: float) -> Column:
    """Return ``((1 + value)^exponent - 1) / exponent``, or ``ln(1 + value)`` at exponent 0; null for negative values."""
    log_value = F.when(value >= 0, F.log1p(value))
    return F.expm1(log_value * exponent) / exponent if exponent else log_value


def normal_density(z: Column) -> Column:
    """Compute the standard normal density at ``z``."""
    return F.exp(z * z / -2) / math.sqrt(2 * math.pi)


def normal_quantile(probability: Column) -> Column:
    """Compute the standard normal quantile (inverse CDF) of a probability strictly between 0 and 1."""
    centred = probability - 0.5
    tail_prob = F.least(probability, 1 - probability)
    centre_approx = centred * _polynomial_ratio(
        centred * centred, _CENTRE_NUMERATOR, _CENTRE_DENOMINATOR
    )
    tail_approx = -F.signum(centred) * _polynomial_ratio(
        F.sqrt(-2 * F.log(tail_prob)), _TAIL_NUMERATOR, _TAIL_DENOMINATOR
    )
    return F.when(tail_prob < _TAIL_PROBABILITY, tail_approx).otherwise(centre_approx)


def _polynomial_ratio(
    x: Column, numerator: Sequence[float], denominator: Sequence[float]
) -> Column:
    def evaluate_polynomial(coefficients: Sequence[float]) -> Column:
        return reduce(lambda acc, coefficient: x * acc + coefficient, coefficients)

    return evaluate_polynomial(numerator) / evaluate_polynomial(denominator)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the negative log likelihood of a 0/1 label, avoiding overflow for large log odds."""
    return (
        F.log1p(F.exp(-F.abs(log_odds)))
        + F.greatest(log_odds, F.lit(0.0))
        - label * log_odds
    )


def predicted_class(prob: Column) -> Column:
    """Return 1 if the probability exceeds ``DECISION_THRESHOLD``, otherwise 0."""
    return as_flag(prob > DECISION_THRESHOLD)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
