"""Column expressions for splitting and checking raw CSV lines.

Lines follow double-quote CSV rules: a field is either unquoted (no commas
or quotes) or wrapped in double quotes, with a doubled quote standing for
one quote. Everything here is a built-in Spark expression, so parsing runs
inside whole-stage code generation on the executors. The regexes use
possessive quantifiers, which never backtrack, so long quoted fields such
as group-loan name lists cost linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: quoted (with "" escapes) or unquoted.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# A whole line made of well-formed fields.
LINE_PATTERN = rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+$"

# Text accepted for each numeric type; anything else is malformed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$|^NaN$"


def csv_fields(line: Column) -> Column:
    """The line's raw fields as ``array<string>`` (still quoted); null if malformed.

    A single linear regex pass; quotes are removed later, and only from the
    fields a reader actually binds (``unquote``).
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD_PATTERN})"), 1)
    return F.when(line.rlike(LINE_PATTERN), raw)


def unquote(field: Column) -> Column:
    """A raw field's text: outer quotes removed and doubled quotes collapsed."""
    return F.when(
        field.startswith('"'),
        F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def is_blank(line: Column) -> Column:
    """An empty line (or one of spaces only) carries no record."""
    return F.trim(line) == ""


def parses_as(text: Column, type_name: str) -> Column:
    """True when non-null ``text`` is valid for ``type_name`` (int, bigint or double)."""
    if type_name == "double":
        return text.rlike(DOUBLE_PATTERN)
    if type_name in ("int", "bigint"):
        return text.rlike(INTEGER_PATTERN) & text.try_cast(type_name).isNotNull()
    raise ValueError(f"no parse rule for {type_name}")
