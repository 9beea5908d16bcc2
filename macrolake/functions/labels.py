"""Labels of the recession and dashboard layers, as chained conditions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sahm-style thresholds on the unrounded gap, highest first: (lower bound, regime label).
REGIME_THRESHOLDS = (
    (Decimal("0.5"), "RECESSION SIGNAL"),
    (Decimal("0.3"), "ELEVATED RISK"),
    (Decimal("0.1"), "WATCH"),
)
REGIME_DEFAULT = "NORMAL"
SIGNAL_THRESHOLD = Decimal("0.5")

# Band around the trailing mean used by the value status label.
BAND_UPPER = Decimal("1.05")
BAND_LOWER = Decimal("0.95")


def recession_signal(gap: Column, threshold: Decimal = SIGNAL_THRESHOLD) -> Column:
    """True when the unrounded gap reaches the threshold, else false (never null for a non-null gap)."""
    return F.when(gap >= F.lit(threshold), F.lit(True)).otherwise(F.lit(False))


def economic_regime(gap: Column, thresholds=REGIME_THRESHOLDS) -> Column:
    """First threshold the unrounded gap reaches, else NORMAL."""
    expr = None
    for bound, label in thresholds:
        cond = gap >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(REGIME_DEFAULT))


def trend_direction(rounded_change: Column) -> Column:
    """UP / DOWN on the rounded change; FLAT for zero or null."""
    return (
        F.when(rounded_change > 0, F.lit("UP"))
        .when(rounded_change < 0, F.lit("DOWN"))
        .otherwise(F.lit("FLAT"))
    )


def value_status(current: Column, window_sum: Column, window_count: Column) -> Column:
    """Position of a value against its trailing mean, compared exactly.

    ``current > 1.05 x mean`` is tested as ``current x count > 1.05 x sum`` so
    that exact ties never depend on the mean's last digit. ABOVE_AVERAGE is
    tested first, so it wins where a negative mean makes the bands overlap.
    """
    scaled = current * window_count.cast("decimal(20,0)")
    return (
        F.when(scaled > window_sum * F.lit(BAND_UPPER), F.lit("ABOVE_AVERAGE"))
        .when(scaled < window_sum * F.lit(BAND_LOWER), F.lit("BELOW_AVERAGE"))
        .otherwise(F.lit("NORMAL"))
    )
