"""Column functions for parsing CSV text.

Spark's CSV reader applies one header to all files and silently repairs malformed lines. Landed
files each have their own header, and malformed lines must be detected. The patterns use possessive
quantifiers, so they run in linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'

# Null markers commonly written by other tools.
NULL_VALUES = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Patterns for type inference, ordered from the narrowest type.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?|(?i)inf(inity)?)",
    "boolean": r"(?i)true|false",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}.*",
}


def lines(text: str) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return F.array_remove(F.split(text, r"\r?\n"), "")


def fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, or return null if a quote is unclosed.

    A quote character only opens a quoted field when it is the field's first character.
    """

    def unquote(field: Column) -> Column:
        content = F.replace(
            F.regexp_extract(field, rf"\A{_QUOTED}", 1), F.lit('""'), F.lit('"')
        )
        suffix = F.regexp_replace(field, rf"\A{_QUOTED}", "")
        return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)

    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        ~opens_quote(line),
        F.transform(
            F.regexp_extract_all(terminated, F.lit(rf"\G({_FIELD}),"), 1), unquote
        ),
    )


def opens_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & ~F.concat(line, F.lit(",")).rlike(
        rf"\A(?:{_FIELD},)*+\z"
    )


def stays_in_quotes(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return ~line.contains('"') | opens_quote(F.concat(F.lit('"'), line))


def narrowest_type(field: str) -> str:
    """Build SQL that infers the narrowest type name for ``field``, or null for missing values."""
    cases = " ".join(
        rf"WHEN {field} RLIKE r'\A({pattern})\z' AND try_cast({field} AS {kind}) IS NOT NULL "
        f"THEN '{kind}'"
        for kind, pattern in _TYPE_PATTERNS.items()
    )
    is_missing = f"coalesce({field}, '') IN {NULL_VALUES}"
    return f"CASE WHEN {is_missing} THEN null {cases} ELSE 'string' END"


def cast(field: str, kind: str) -> str:
    """Build SQL that casts the string ``field`` to type ``kind``, with missing values as null."""
    if kind == "string":
        return try_cast_sql(field, kind)
    return f"cast(if({field} IN {NULL_VALUES}, null, {field}) AS {kind})"


def try_cast_sql(field: str, kind: str) -> str:
    """Build SQL that casts ``field`` to type ``kind``; null if it fails a strict format check."""
    if kind == "string":
        return f"nullif({field}, '')"
    pattern = {"int": r"[0-9]{1,4}", "double": r"-?[0-9]++(\.[0-9]++)?"}[kind]
    return rf"if({field} RLIKE r'\A{pattern}\z', try_cast({field} AS {kind}), null)"
