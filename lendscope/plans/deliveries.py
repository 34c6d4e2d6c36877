"""Checking received export files against the sender's list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of one of Spark's bitmaps: so many line numbers make up a block.
BLOCK = 32768


def _first_gap(bits: Column) -> Column:
    """The place (from 0) of the first zero bit; ``BLOCK`` if all are ones."""
    digits = F.hex(bits)
    full = (F.length(F.regexp_extract(digits, "^(?:FF)*+", 0)) / 2).cast("int")
    byte = F.conv(F.substring(digits, 2 * full + 1, F.lit(2)), 16, 10).cast("int")
    gap = F.log2(F.bitwise_not(byte).bitwiseAND(byte + 1)).cast("int")
    return F.when(full * 8 < BLOCK, 8 * full + gap).otherwise(BLOCK)


def first_missing_lines(lines: DataFrame) -> DataFrame:
    """``file_name, received_lines, next_line``: the lines of each file, and the smallest number from 1 that no line has.

    Each block of line numbers becomes a bitmap, built up within tasks before
    anything moves. A file's first gap is in its first block with a zero bit, or in a
    block that is absent altogether, so no file is sorted and a file that holds most
    of all lines is no more than its blocks.
    """
    number = F.when(F.col("line_no") > 0, F.col("line_no"))
    blocks = lines.groupBy("file_name", F.bitmap_bucket_number(number).alias("block")).agg(
        F.count("*").alias("rows"), F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")
    )
    gaps = blocks.select("file_name", "block", "rows", _first_gap(F.col("bits")).alias("gap"))
    full = gaps.where(F.col("gap") == BLOCK).select("file_name", (F.col("block") + 1).alias("block"))
    start = gaps.select("file_name", F.lit(1).cast("long").alias("block")).distinct()
    absent = full.union(start).join(gaps.select("file_name", "block"), ["file_name", "block"], "left_anti")
    first = lambda gap: (F.col("block") - 1) * BLOCK + gap + 1
    found = gaps.select("file_name", "rows", F.when(F.col("gap") < BLOCK, first(F.col("gap"))).alias("next_line"))
    found = found.union(absent.select("file_name", F.lit(0), first(F.lit(0))))
    return found.groupBy("file_name").agg(F.sum("rows").alias("received_lines"), F.min("next_line").alias("next_line"))


def export_delivery_audit(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every export file that was listed or received, and what is wrong with its delivery.

    ``manifest`` (file_name, line_count) is the sender's list, one row per file. A
    file is ``unlisted``, ``missing``, ``unstated`` (its length isn't given),
    ``short`` (a line is missing, the first of them in ``first_missing_line``),
    ``long`` or ``complete``, whichever holds first.
    """
    listed = manifest.select("file_name", F.lit(True).alias("listed"), F.col("line_count").cast("long").alias("expected_lines"))
    files = first_missing_lines(lines).join(listed, "file_name", "full").withColumn("received_lines", F.coalesce("received_lines", F.lit(0)))
    missing = F.coalesce("next_line", F.lit(1).cast("long"))
    files = files.withColumn("first_missing_line", F.when(missing <= F.col("expected_lines"), missing))
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("received_lines") == 0, "missing")
        .when(F.col("expected_lines").isNull(), "unstated")
        .when(F.col("first_missing_line").isNotNull(), "short")
        .when(F.col("received_lines") > F.col("expected_lines"), "long")
        .otherwise("complete")
    )
    return files.select("file_name", "expected_lines", "received_lines", "first_missing_line", status.alias("status"))


# Reference SQL (DuckDB dialect).
EXPORT_DELIVERY_AUDIT_SQL = """
WITH r AS (SELECT file_name, count(*) AS received_lines FROM export_lines GROUP BY file_name),
g AS (
  SELECT file_name, min(n) AS first_missing_line
  FROM (SELECT file_name, unnest(generate_series(1, line_count)) AS n FROM export_manifest) AS e
  WHERE NOT EXISTS (SELECT 1 FROM export_lines AS l WHERE l.file_name = e.file_name AND l.line_no = e.n)
  GROUP BY file_name)
SELECT file_name, line_count AS expected_lines, coalesce(received_lines, 0) AS received_lines, first_missing_line,
       CASE WHEN m.file_name IS NULL THEN 'unlisted' WHEN received_lines IS NULL THEN 'missing'
            WHEN line_count IS NULL THEN 'unstated' WHEN first_missing_line IS NOT NULL THEN 'short'
            WHEN received_lines > line_count THEN 'long' ELSE 'complete' END AS status
FROM export_manifest AS m FULL JOIN r USING (file_name) LEFT JOIN g USING (file_name)
"""
