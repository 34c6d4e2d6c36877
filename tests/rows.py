"""Small hand-built tables for edge-case tests."""

from lendscope.schemas import LOAN_SCHEMA, PARTNER_SCHEMA, POVERTY_SCHEMA


def loan(loan_id, country=None, sector=None, loan_amount=None, funded=None, needed="auto", rating=None,
         popularity=None, name=None, activity=None, posted=None):
    if needed == "auto":
        needed = None if loan_amount is None or funded is None else loan_amount - funded
    return (loan_id, name, popularity, loan_amount, funded, needed, None, posted, None, rating, country, sector,
            activity)


def loans_df(spark, rows):
    return spark.createDataFrame(rows, LOAN_SCHEMA)


def partners_df(spark, rows):
    """rows: (partner_id, lender_name, loan_theme_type, country, number_of_loans[, amount])."""
    full = [(r[0], r[1], None, r[2], r[3], None, r[4], r[5] if len(r) > 5 else None) for r in rows]
    return spark.createDataFrame(full, PARTNER_SCHEMA)


def mpi_df(spark, rows):
    return spark.createDataFrame(rows, POVERTY_SCHEMA)
