"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Expression = Column | str
"""A Column, or a SQL expression string such as a column name."""


def as_column(expression: Expression) -> Column:
    """Convert a SQL expression string to a Column. Columns are returned unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def aliased(**expressions: Expression) -> list[Column]:
    """Alias each expression with its keyword name, for use in `select`, `agg` and `struct`."""
    return [
        (
            F.expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def sql_list(words: Iterable[str]) -> str:
    """Format strings as the value list of a SQL `IN` clause. Values are not escaped."""
    return "(" + ", ".join(f"'{word}'" for word in words) + ")"


def ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of field names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def map_of(entries: Mapping[str, str]) -> Column:
    """Build a `map<string,double>` column from a mapping of keys to SQL expressions."""
    return F.expr(
        "map("
        + ", ".join(f"'{key}', double({value})" for key, value in entries.items())
        + ")"
    )


def first_failed_rule(**rules: Expression) -> Column:
    """Return the name of the first failing rule, or null if all pass. A rule that evaluates to null fails."""
    return F.coalesce(
        *(F.when(as_column(rule), None).otherwise(name) for name, rule in rules.items())
    )


def with_columns_once(rows: DataFrame, **expressions: Expression) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. Wrapping the expressions
    in a generator prevents this.
    """
    return rows.select("*", F.inline(F.array(F.struct(*aliased(**expressions)))))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
