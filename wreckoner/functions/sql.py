"""Helpers for escaping identifiers and literals in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name for SQL. Names from file headers may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return an escaped SQL string literal that is also safe from Spark's ``${...}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_array_sql(values: Iterable[str]) -> str:
    """Return a SQL expression for an array of the given strings."""
    return f"CAST(array({', '.join(text_literal(value) for value in values)}) AS array<string>)"
