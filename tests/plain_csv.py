"""A plain-Python reading of export lines, written from the file rules alone.

Used as the brute-force expectation for the Spark readers: one loop over
every line of every file, with Python's own csv module doing the splitting.
"""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")

LOAN_TYPES = {
    "loan_id": "bigint", "borrower_name": "string", "profile_popularity": "int", "loan_amount": "int",
    "funded_amount": "int", "amount_needed": "int", "lars_ratio": "double", "posted_date": "string",
    "planned_expiration_date": "string", "borrower_rating": "double", "country": "string",
    "business_sector": "string", "business_activity": "string",
}
PARTNER_TYPES = {
    "partner_id": "bigint", "lender_name": "string", "sector": "string", "loan_theme_type": "string",
    "country": "string", "region": "string", "number_of_loans": "int",
    "loaned_amount_for_theme_region_combo": "int",
}
POVERTY_TYPES = {"country": "string", "region": "string", "world_region": "string", "MPI": "double"}
KINDS = {"loans": (LOAN_TYPES, ()), "partners": (PARTNER_TYPES, ("sector",)), "mpi": (POVERTY_TYPES, ())}


def split(line: str) -> list[str] | None:
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


def convert(text: str, type_name: str):
    """(ok, value) for one non-empty field."""
    if type_name == "string":
        return True, text
    if type_name in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return False, None
        value = int(text)
        lo, hi = INT32 if type_name == "int" else INT64
        return lo <= value <= hi, value
    if text == "NaN":
        return True, math.nan
    return (True, float(text)) if NUMBER.fullmatch(text) else (False, None)


def read_kind(rows, kind: str):
    """(valid typed rows, malformed (file, line_no), per-file stats) for one kind of file."""
    types, optional = KINDS[kind]
    files = defaultdict(list)
    for file_name, arrived_at, line_no, line in rows:
        if file_name.startswith(f"exports/{kind}/"):
            files[file_name].append((line_no, line, arrived_at))
    valid, malformed, stats = [], [], {}
    for file_name, lines in files.items():
        lines.sort()
        header = split(lines[0][1]) if lines[0][0] == 1 else None
        missing = header is None or any(c not in header for c in types if c not in optional)
        counts = {"valid": 0, "malformed": 0, "blank": 0}
        for line_no, line, _ in lines:
            if line_no == 1:
                continue
            if line.strip() == "":
                counts["blank"] += 1
                continue
            fields = split(line)
            ok = not missing and fields is not None and len(fields) == len(header)
            record = []
            if ok:
                for column, type_name in types.items():
                    text = fields[header.index(column)] if column in header else ""
                    if text == "":
                        record.append(None)
                        continue
                    good, value = convert(text, type_name)
                    ok = ok and good
                    record.append(value)
            if ok:
                valid.append(tuple(record))
                counts["valid"] += 1
            else:
                malformed.append((file_name, line_no))
                counts["malformed"] += 1
        stats[file_name] = (missing, counts)
    return valid, malformed, stats
