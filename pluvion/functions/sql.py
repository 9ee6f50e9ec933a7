"""Helpers for building DataFrames from named SQL expressions.

Jobs project dozens of columns at a time. A SQL expression string takes a single JVM call,
whereas a ``Column`` tree takes one per operator.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plain decimal notation: no exponent, plus sign or surrounding whitespace.
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def alias_exprs(**exprs: str) -> list[Column]:
    """Return an aliased column for each SQL expression."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]


def with_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns, evaluating every expression against the input columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def select_exprs(df: DataFrame, /, *columns: str, **exprs: str) -> DataFrame:
    """Select the given columns, followed by the named expressions."""
    return df.selectExpr(
        *columns, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def aggregate(df: DataFrame, by: Sequence[str] = (), /, **exprs: str) -> DataFrame:
    """Aggregate by the given keys, or globally if ``by`` is empty."""
    return df.groupBy(*by).agg(*alias_exprs(**exprs))


def window_clause(
    partition_cols: Sequence[str], order_cols: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the ``OVER`` clause for a window function."""
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {', '.join(order_cols)}" if order_cols else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def stack_expr(
    exprs_by_key: Mapping[str, Sequence[str]], output_cols: Sequence[str]
) -> str:
    """Build a ``stack`` expression that emits one row per entry: the key as a string, then its expressions."""
    values = ", ".join(
        ", ".join([quoted(key), *exprs]) for key, exprs in exprs_by_key.items()
    )
    return f"stack({len(exprs_by_key)}, {values}) AS ({', '.join(output_cols)})"


def double(value: float) -> str:
    """Format a value as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"


def as_formula(value: float | str) -> str:
    """Format a number or SQL expression as a parenthesized subexpression."""
    return f"({value})" if isinstance(value, str) else double(value)


def array_of(values: Iterable[float | str]) -> str:
    """Build a SQL array from numbers or expressions."""
    return f"array({', '.join(map(as_formula, values))})"


def substitute_column(expr: str, column: str, value: float | str) -> str:
    """Replace references to a column in ``expr`` with a number or another expression."""
    return as_formula(value).join(re.split(rf"\b{column}\b", expr))


def nullable_double(value: float | None) -> str:
    """Return a SQL double literal, or a typed null for ``None``."""
    return "CAST(NULL AS DOUBLE)" if value is None else double(value)


def date_literal(date: datetime.date | str) -> str:
    """Return a SQL date literal. String input must be a valid ISO date."""
    return f"DATE '{datetime.date.fromisoformat(str(date))}'"


def quoted(text: str) -> str:
    """Return an escaped SQL string literal. Dollar signs are also escaped to prevent Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quoted_list(strings: Iterable[str]) -> str:
    """Return comma-separated SQL string literals."""
    return ", ".join(map(quoted, strings))


def schema_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{name} {type_name}" for name, type_name in column_types.items())


def is_decimal(text: str) -> str:
    """Build a predicate that checks whether a string is a number in plain decimal notation."""
    return f"({text} RLIKE {quoted(DECIMAL_PATTERN)})"


def decimal_or_null(text: str) -> str:
    """Build an expression that parses a string as a double. Unlike a cast, 'nan', '1e3' and ' 1' yield null."""
    return f"IF({is_decimal(text)}, try_cast({text} AS DOUBLE), NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Build a division expression that yields 0 when the ratio is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sigmoid(log_odds: str) -> str:
    """Build an expression that converts log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def format_percent(fraction: str) -> str:
    """Build an expression that formats a fraction as a percentage with one decimal place, such as '7.0%'."""
    return f"nvl2({fraction}, format_string('%.1f%%', 100 * {fraction}), NULL)"
