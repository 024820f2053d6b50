"""Quoting and aliasing helpers for SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def identifier(*parts: str) -> str:
    """Return a qualified identifier with every part quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(text, values))


def holds(condition: str) -> str:
    """Wrap a condition so that null evaluates to false."""
    return f"coalesce({condition}, false)"


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def preceding_rows_window(partition_by: str, order_by: str) -> str:
    """Return an OVER clause spanning all rows of the partition before the current row."""
    return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def day_window(partition_by: Iterable[str], days_before: int, days_after: int) -> str:
    """Return an OVER clause spanning calendar days around ``claim_date``.

    Apply it to daily totals rather than individual claims, so that each partition has one row per day
    regardless of how many claims share its key.
    """
    return (
        f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY unix_date(claim_date) "
        f"RANGE BETWEEN {days_before} PRECEDING AND {days_after} FOLLOWING)"
    )
