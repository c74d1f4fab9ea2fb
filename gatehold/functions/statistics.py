"""Statistical expressions and helpers."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, sqrt, stddev_samp, when

# 95th percentile of the chi-square distribution with one degree of freedom.
CHI_SQUARE_CRITICAL = 3.841
# For values up to 2**SAFE_EXPONENT, the sum of squares does not overflow at any table size.
SAFE_EXPONENT = 460


def safe_scale_factor(max_abs: float) -> float:
    """Return a divisor that makes values up to ``max_abs`` safe to square (1 unless extreme).

    The divisor is a power of two to avoid rounding error, and is as small as possible so that the
    squares of ordinary values in the same data do not underflow.
    """
    return 2.0 ** max(
        math.frexp(min(abs(max_abs), sys.float_info.max))[1] - SAFE_EXPONENT, 0
    )


def sigmoid(margin: Column) -> Column:
    """Convert a logistic model's margin to a probability."""
    return 1 / (1 + exp(-margin))


def log_loss(margin: str, label: str) -> Column:
    """Compute ``ln(1 + exp(margin)) - label * margin`` without overflow."""
    return expr(
        f"greatest({margin}, 0D) + log1p(exp(-abs({margin}))) - {label} * {margin}"
    )


def sample_std(column: str) -> Column:
    """Aggregate to the sample standard deviation; exactly 0 with fewer than two distinct values."""
    values = col(column)
    scale = safe_scale_factor(math.inf)
    is_safe = greatest(-F.min(values), F.max(values)) < 2.0**SAFE_EXPONENT
    std = when(is_safe, stddev_samp(values)).otherwise(
        stddev_samp(values / scale) * scale
    )
    return when(F.min(values) < F.max(values), std).otherwise(0.0)


def root_mean_square(values: Column, weights: Column) -> Column:
    """Aggregate to the weighted root mean square, ignoring rows with a null weight."""

    def compute_rms(scale: float) -> Column:
        return sqrt(F.sum(weights * F.pow(values / scale, 2)) / F.sum(weights)) * scale

    rms = compute_rms(1.0)
    return when(rms < math.inf, rms).otherwise(compute_rms(safe_scale_factor(math.inf)))


def bin_lower_bound(column: str, width: float) -> Column:
    """Round a value down to the nearest multiple of ``width``."""
    remainder = f"{column} % {width}D"
    return expr(f"{column} - {remainder} - IF({remainder} < 0, {width}D, 0D)")


def is_significant(chi_square: str) -> Column:
    """Test a chi-square statistic with one degree of freedom at the 5% level; false for null."""
    return expr(f"coalesce({chi_square} > {CHI_SQUARE_CRITICAL}D, false)")


def gini_gain(n_left: str, late_left: str, n_right: str, late_right: str) -> Column:
    """Compute a split's Gini impurity decrease, weighted by row count; 0 if either side is empty.

    Using a squared term instead of a difference of impurities keeps the result non-negative and
    makes mirrored splits tie exactly.
    """
    imbalance = f"(double({late_left}) * {n_right} - double({late_right}) * {n_left})"
    size_product = f"double({n_left}) * {n_right}"
    gain = f"2 * {imbalance} * {imbalance} / ({size_product}) / ({n_left} + {n_right})"
    return expr(f"IF({size_product} > 0, {gain}, 0D)")
