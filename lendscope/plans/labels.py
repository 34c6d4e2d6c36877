"""One spelling for each country and sector.

The tables are joined on country and sector names exactly as stored, so a variant
such as ``retail`` or ``South_Vale`` loses its rows in every join. The job here
finds the variants of each name and writes the tables with the most frequent one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The columns that hold each kind of name, by table.
LABEL_COLUMNS = {
    "country": {"loan_requests": "country", "partner_themes": "country", "poverty_regions": "country"},
    "sector": {"loan_requests": "business_sector", "partner_themes": "loan_theme_type"},
}


def preferred_spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """``kind, spelling, row_count, preferred`` for every country and sector name in ``tables``.

    Names are the same if they are equal once underscores are spaces, outer spaces
    are gone and letters are in lower case. The preferred spelling is the one on most
    rows of all tables, of equally frequent ones the first in code point order.
    """
    columns = [
        tables[table].select(F.lit(kind).alias("kind"), F.col(column).alias("spelling"))
        for kind, places in LABEL_COLUMNS.items()
        for table, column in places.items()
    ]
    label = F.lower(F.trim(F.translate("spelling", "_", " ")))
    counts = reduce(DataFrame.union, columns).groupBy("kind", "spelling").agg(F.count("*").alias("row_count"))
    counts = counts.withColumn("label", label).where("label <> ''")
    best = counts.groupBy("kind", "label").agg(F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"].alias("preferred"))
    return counts.join(best, ["kind", "label"]).select("kind", "spelling", "row_count", "preferred")


def with_preferred_spellings(table: DataFrame, name: str, spellings: DataFrame) -> DataFrame:
    """The rows of the table called ``name`` with each country and sector name in its preferred spelling."""
    changed = spellings.where("spelling <> preferred")
    result = table
    for kind, places in LABEL_COLUMNS.items():
        if column := places.get(name):
            new = changed.where(F.col("kind") == kind).select(F.col("spelling").alias(column), F.col("preferred").alias("_preferred"))
            renamed = F.coalesce("_preferred", column).alias(column)
            result = result.join(new, column, "left").select(*(renamed if c == column else F.col(c) for c in table.columns))
    return result


def label_cleanup_job(tables: dict[str, DataFrame], target: str) -> None:
    """Write ``tables`` with preferred spellings, and the list of spellings as ``spellings``, into the new folder ``target``.

    ``tables`` are ``loan_requests``, ``partner_themes`` and ``poverty_regions``, of
    which all rows and all other values are kept. Running the job on what it wrote
    changes nothing.
    """
    spark = tables["loan_requests"].sparkSession
    preferred_spellings(tables).write.parquet(f"{target}/spellings.parquet")
    spellings = spark.read.parquet(f"{target}/spellings.parquet")
    for name, table in tables.items():
        with_preferred_spellings(table, name, spellings).write.parquet(f"{target}/{name}.parquet")


# Reference SQL (DuckDB dialect) for the list of spellings.
PREFERRED_SPELLINGS_SQL = """
WITH s AS (
  SELECT 'country' AS kind, country AS spelling FROM loan_requests
  UNION ALL SELECT 'country', country FROM partner_themes
  UNION ALL SELECT 'country', country FROM poverty_regions
  UNION ALL SELECT 'sector', business_sector FROM loan_requests
  UNION ALL SELECT 'sector', loan_theme_type FROM partner_themes),
c AS (
  SELECT kind, spelling, count(*) AS row_count, lower(trim(replace(spelling, '_', ' '), ' ')) AS label
  FROM s GROUP BY ALL HAVING label <> '')
SELECT kind, spelling, row_count,
       first(spelling) OVER (PARTITION BY kind, label ORDER BY row_count DESC, spelling COLLATE "C") AS preferred
FROM c
"""
