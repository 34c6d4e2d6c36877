"""Column layouts of the three micro-lending tables.

Every field is nullable: the source exports mark all of them optional, and
the analytics treat a missing value as "unknown" rather than failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One row per loan request (or a later snapshot of it), in the standard order.
LOAN_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("borrower_name", T.StringType()),
        T.StructField("profile_popularity", T.IntegerType()),
        T.StructField("loan_amount", T.IntegerType()),
        T.StructField("funded_amount", T.IntegerType()),
        T.StructField("amount_needed", T.IntegerType()),
        T.StructField("lars_ratio", T.DoubleType()),
        T.StructField("posted_date", T.StringType()),
        T.StructField("planned_expiration_date", T.StringType()),
        T.StructField("borrower_rating", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("business_sector", T.StringType()),
        T.StructField("business_activity", T.StringType()),
    ]
)

# One row per lending partner, loan theme, country and region.
PARTNER_SCHEMA = T.StructType(
    [
        T.StructField("partner_id", T.LongType()),
        T.StructField("lender_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("loan_theme_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("number_of_loans", T.IntegerType()),
        T.StructField("loaned_amount_for_theme_region_combo", T.IntegerType()),
    ]
)

# One row per sub-national region with its Multidimensional Poverty Index.
POVERTY_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("world_region", T.StringType()),
        T.StructField("MPI", T.DoubleType()),
    ]
)

LOAN_COLUMNS = [f.name for f in LOAN_SCHEMA.fields]
PARTNER_COLUMNS = [f.name for f in PARTNER_SCHEMA.fields]
POVERTY_COLUMNS = [f.name for f in POVERTY_SCHEMA.fields]

# Columns a partner file may omit; they are filled with null.
OPTIONAL_PARTNER_COLUMNS = ("sector",)


def conform(df: DataFrame, schema: T.StructType, optional: tuple[str, ...] = ()) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name and cast each column.

    Extra columns are dropped; a missing required column raises, and a
    missing optional column becomes null. Binding by name (never by
    position) keeps files with reordered or extra columns correct.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
