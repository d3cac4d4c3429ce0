"""Courier payout rules and age bands as column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Courier payout tiers: commission share, low-rating share and floor,
# top-rating share and cap, and the mean-rating thresholds.
COMMISSION_SHARE = Decimal("0.5")
BASE_SHARE = Decimal("0.05")
LOW_RATING_BELOW = 8
LOW_RATING_FLOOR = Decimal("400")
TOP_RATING_FROM = 10
TOP_SHARE = Decimal("0.10")
TOP_RATING_CAP = Decimal("1000")

# Age bands, inclusive; any other age, or none, falls in the last label.
AGE_BANDS = [(0, 17, "0-17"), (18, 25, "18-25"), (26, 35, "26-35"), (36, 45, "36-45"), (46, 60, "46-60")]
AGE_BAND_OTHER = "61+"


def commission(total_cost: Column) -> Column:
    """Company commission: half of the order value."""
    return total_cost * F.lit(COMMISSION_SHARE)


def courier_income(total_cost: Column, rating_sum: Column, rating_count: Column) -> Column:
    """Courier payout for a period from the order value and the rating sum and count.

    A mean rating below 8 earns 5% with a floor of 400; 10 or more earns 10%
    capped at 1000; anything else, or no rating, earns 5%. The tier compares
    the rating sum with the threshold times the count, so the mean is never
    rounded before the comparison. A NULL order value gives NULL.
    """
    base = total_cost * F.lit(BASE_SHARE)
    top = total_cost * F.lit(TOP_SHARE)
    has_rating = rating_count > 0
    low = has_rating & (rating_sum < rating_count * F.lit(LOW_RATING_BELOW))
    high = has_rating & (rating_sum >= rating_count * F.lit(TOP_RATING_FROM))
    return (
        F.when(low, F.when(base < F.lit(LOW_RATING_FLOOR), F.lit(LOW_RATING_FLOOR)).otherwise(base))
        .when(high, F.when(top > F.lit(TOP_RATING_CAP), F.lit(TOP_RATING_CAP)).otherwise(top))
        .otherwise(base)
    )


def age_band(age: Column) -> Column:
    """Label of the inclusive age band holding ``age``; NULL or out of range gives ``61+``."""
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_OTHER))
