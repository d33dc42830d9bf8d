"""General expressions for null handling, row selection and avoiding repeated evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def first_row(*order_by: str) -> Column:
    """Aggregate to the first row ordered by the given columns, ascending with nulls last.

    Returns a struct with a field for each column. Unlike a ranking window, this uses partial
    aggregation before the shuffle, so it is not affected by key skew.
    """
    fields = [
        (F.isnull(name).alias(f"{name}_is_null"), F.col(name)) for name in order_by
    ]
    return F.min(F.struct(*[field for pair in fields for field in pair]))


def select_struct_fields(struct_col: str, *field_names: str) -> list[Column]:
    """Select struct fields as top-level columns with the same names."""
    return [F.col(f"{struct_col}.{name}").alias(name) for name in field_names]


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, however many downstream filters and columns reference it.

    Catalyst inlines a projected expression into each pushed-down filter, which would parse the
    same text several times. Wrapping it in a generator blocks that pushdown.
    """
    return F.explode(F.array(value))
