"""SQL string builders for literals and for expressions repeated across many columns.

Expressions with hundreds of terms are built as strings and parsed once; building them from ``Column``
objects would take several JVM calls per term.
"""

from collections.abc import Iterable

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = "".join(
    map(
        chr,
        (
            *range(9, 14),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def quote_name(name: str) -> str:
    """Quote a column name with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    return f"{float(value)!r}D"


def sql_string(text: str) -> str:
    """Build a hex-encoded string literal, which needs no escaping under any parser setting."""
    return f"cast(x'{text.encode().hex()}' as string)"


def sql_double_array(values: Iterable[float]) -> str:
    """Build an array expression that is a single plan node and is constant-folded to one literal by the optimiser."""
    return f"cast(split('{','.join(repr(float(value)) for value in values)}', ',') as array<double>)"


def _has_printable_ascii_ends(expr: str) -> str:
    """Build a predicate for strings that start and end with printable ASCII and so need no trimming.

    Used as a fast path: trimming costs ten times as much as this check.
    """
    return f"{expr} between '!' and '~' and substr(binary({expr}), -1) between x'21' and x'7e'"


def sql_trim(expr: str) -> str:
    return f"if({_has_printable_ascii_ends(expr)}, {expr}, btrim({expr}, {sql_string(WHITESPACE_CHARS)}))"


def sql_trim_to_null(expr: str) -> str:
    """Build SQL that trims ``expr`` and returns null if the result is empty."""
    return f"if({_has_printable_ascii_ends(expr)}, {expr}, nullif(btrim({expr}, {sql_string(WHITESPACE_CHARS)}), ''))"


def sql_cast_double(column: str) -> str:
    return f"double({quote_name(column)})"


def sql_cast_string(column: str) -> str:
    return f"string({quote_name(column)})"


def sql_filled_number(column: str, fill: float) -> str:
    return f"coalesce({sql_cast_double(column)}, {sql_double(fill)})"


def sql_filled_category(column: str, fill: str) -> str:
    """Build SQL that casts ``column`` to a trimmed string (true/false for booleans), or ``fill`` if null or blank."""
    return f"coalesce({sql_trim_to_null(sql_cast_string(column))}, {sql_string(fill)})"
