"""SQL expression helpers for identifiers. String comparisons are exact, and trimming removes only spaces."""

from collections.abc import Iterable

from zonelevy.config import FIELD_WIDTHS

SEPARATOR = ", "


def literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_literal_sql(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def isin_sql(column: str, values: Iterable[str]) -> str:
    """Return a SQL ``IN`` predicate for a column, or ``false`` if there are no values."""
    literals = ", ".join(map(literal, values))
    return f"{column} IN ({literals})" if literals else "false"


def blank(column: str) -> str:
    """Return a SQL predicate that matches null, empty or all-space values. It never evaluates to null."""
    return f"(coalesce(trim({column}), '') = '')"


def length_violation_sql() -> str:
    """Return SQL for a reason code if ``pid``, ``aan`` or ``code`` is too long for the billing system, else null."""
    cases = (
        f"WHEN length({name}) > {width} THEN '{name.upper()}_TOO_LONG'"
        for name, width in FIELD_WIDTHS.items()
    )
    return f"CASE {' '.join(cases)} END"


def code_list_sql(column: str = "code") -> str:
    """Return a SQL aggregate of a group's distinct levy codes, sorted ascending and comma-separated (null if none)."""
    return f"nullif(array_join(sort_array(collect_set({column})), '{SEPARATOR}'), '')"
