"""Numeric expressions for loads and latencies."""

import re
from collections.abc import Iterable
from decimal import Decimal

# Predicates for runs that produced load, and for runs with a complete measurement.
IS_SUCCESSFUL = "coalesce(iops > 0, false)"
HAS_MEASUREMENTS = "(iops > 0 AND resp_time > 0)"

# Targets are rounded to two significant digits below this load, and to three at or above it.
_THREE_DIGIT_THRESHOLD = 100_000


def round_load(load: str) -> str:
    """Round a load half-to-even to a few significant digits, giving an easy-to-type target."""
    digits = f"if({load} < {_THREE_DIGIT_THRESHOLD}, 2, 3)"
    unit = f"pow(10, floor(log10({load})) + 1 - {digits})"
    return f"""try_cast(CASE
        WHEN {load} >= 10 THEN rint(({load}) / {unit}) * {unit}
        WHEN {load} >= 1 THEN rint(({load}) * 10) / 10
        ELSE rint(({load}) * 100) / 100
    END AS bigint)"""


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return f"try_divide({numerator}, {denominator})"


def improvement_pct(before: str, after: str) -> str:
    """Return the percentage decrease from a positive ``before`` to ``after``."""
    return f"({before} - {after}) / {before} * 100"


def midpoint(low: str, high: str) -> str:
    """Return the midpoint of two loads."""
    return f"(({high} - {low}) / 2 + {low})"


def interpolate(x: str, x0: str, y0: str, x1: str, y1: str) -> str:
    """Linearly interpolate y at ``x`` from two points with distinct x values."""
    return f"({y0} + try_divide(({y1} - {y0}) * ({x} - {x0}), {x1} - {x0}))"


def interpolate_crossing(threshold: str, x0: str, y0: str, x1: str, y1: str) -> str:
    """Return the x at which a segment crosses ``threshold``, or null if it does not.

    One endpoint on the threshold counts as a crossing; both endpoints on it do not.
    """
    crosses = f"signum({y0} - {threshold}) <> signum({y1} - {threshold})"
    return f"if({crosses}, {interpolate(threshold, y0, x0, y1, x1)}, NULL)"


def zero_below(value: str, tolerance: float) -> str:
    """Replace magnitudes below ``tolerance`` with 0 to suppress rounding noise."""
    return f"if(abs({value}) < {tolerance!r}D, 0D, {value})"


def cutoff_column(threshold: float) -> str:
    """Return a threshold's cutoff column name: ``cutoff_2ms``, or ``cutoff_0_5ms`` for 0.5."""
    digits = format(Decimal(str(threshold)).normalize(), "f")
    return f"cutoff_{digits.replace('.', '_').replace('-', 'minus_')}ms"


def parse_cutoff_thresholds(columns: Iterable[str]) -> list[float]:
    """Parse the thresholds from the :func:`cutoff_column` names in ``columns``, in order."""
    matches = filter(
        None, (re.fullmatch("cutoff_((?:minus_)?[0-9_]+)ms", name) for name in columns)
    )
    return [
        float(match[1].replace("minus_", "-").replace("_", ".")) for match in matches
    ]
