"""Field splitting survives an exact round trip: random fields, written the CSV way, read back."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.sources.csv import split_fields

field = st.text(alphabet=st.sampled_from(list('ab ,"é\t;')), max_size=6)


def to_csv(fields):
    out = []
    for f in fields:
        out.append('"' + f.replace('"', '""') + '"' if any(c in f for c in ',"') else f)
    return ",".join(out)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(field, min_size=1, max_size=6), min_size=1, max_size=25))
def test_split_fields_round_trip(spark, lines):
    df = spark.createDataFrame([(i, to_csv(fs)) for i, fs in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, fs in enumerate(lines):
        assert got[i] == [f if f != "" else None for f in fs]
