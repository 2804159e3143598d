"""Spark SQL syntax helpers used to build other expressions."""

from collections.abc import Iterable, Mapping, Sequence

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def literal(value: str | int | float) -> str:
    """Format a Python string or number as a SQL literal. Floats become double literals."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return str(value) if isinstance(value, int) else f"{float(value)!r}D"


def alias_columns(columns: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name`` for use in ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in columns.items()]


def struct(*columns: str, **named_expressions: str) -> str:
    """Build a struct from existing columns followed by named expressions."""
    return f"struct({', '.join([*columns, *alias_columns(named_expressions)])})"


def array(items: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(items)})"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build an ``OVER`` clause for a window function."""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause} {frame})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
