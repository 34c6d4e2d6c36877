"""The CSV line splitter against Python's csv module on generated lines."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendscope.functions.csvline import csv_fields, parses_as, unquote

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"xyz1.-é中') + ["\t"]), max_size=12)


def _line(fields):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=25))
def test_split_matches_python_csv(spark, rows):
    lines = [_line(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    fields = csv_fields(F.col("line"))
    got = df.select("i", F.transform(fields, unquote).alias("f")).orderBy("i").collect()
    for (i, parsed), line in zip(((r.i, r.f) for r in got), lines):
        assert parsed == next(csv.reader([line])), line


def test_malformed_quotes_are_rejected(spark):
    df = spark.createDataFrame([('a,"b',), ('"a"b,c',), ('a,b"c',), ('"a""b",c',)], "line string")
    got = [r[0] for r in df.select(csv_fields(F.col("line"))).collect()]
    assert got[:3] == [None, None, None]
    assert got[3] == ['"a""b"', "c"]


def test_number_rules(spark):
    values = ["12", "+3", "-0", "1,250", "1.5", "abc", "n/a", "99999999999", "NaN", "1e3", ".5", "12.5.1", "-"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(
        "v", parses_as(F.col("v"), "int").alias("i"), parses_as(F.col("v"), "bigint").alias("b"),
        parses_as(F.col("v"), "double").alias("d"),
    ).collect()
    table = {r.v: (r.i, r.b, r.d) for r in got}
    assert table["12"] == (True, True, True)
    assert table["+3"] == (True, True, True)
    assert table["1,250"] == (False, False, False)
    assert table["1.5"] == (False, False, True)
    assert table["99999999999"] == (False, True, True)
    assert table["NaN"] == (False, False, True)
    assert table["1e3"] == (False, False, True)
    assert table["12.5.1"] == (False, False, False)
    assert table["-"] == (False, False, False)
