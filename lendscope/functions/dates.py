"""Reading the mixed date strings found in loan exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted spellings of a posting day, each with the regex that guards
# it and the pattern that parses it.
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
]


def parse_loose_date(col: Column) -> Column:
    """A date from ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` or ``MM/DD/YYYY``.

    Surrounding spaces are ignored; any other text, an impossible day, an
    empty string or null gives null.
    """
    text = F.trim(col)
    out = F.lit(None).cast("date")
    for regex, fmt in reversed(DATE_FORMATS):
        out = F.when(text.rlike(regex), F.to_date(F.try_to_timestamp(text, F.lit(fmt)))).otherwise(out)
    return out


def utc_day(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def day_sql(column: str) -> str:
    """What ``parse_loose_date`` does, in the DuckDB dialect of the reference SQL."""
    formats = [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"), (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y")]
    cases = " ".join(f"WHEN regexp_full_match(trim({column}), '{regex}') THEN try_strptime(trim({column}), '{form}')" for regex, form in formats)
    return f"CAST(CASE {cases} END AS DATE)"
