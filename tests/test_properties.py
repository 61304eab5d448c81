"""Property tests: column functions against plain-Python statements of their rules."""

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from planlake.functions.values import amount, canon, parse_date

# Cell texts built from the characters benefit cells use, plus odd ones.
CELLS = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet=" 0123456789$,.%-/:yYnNaé\t", max_size=12),
        st.sampled_from(["1", " 2 ", "01", "$1,250", "20%", "2025-03-04", "03/04/2025", "2025-02-30", "N/A"]),
    ),
    min_size=1,
    max_size=60,
)

AMOUNT_RULE = re.compile(r"\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?%?")


def canon_py(x):
    if x is None:
        return None
    t = x.strip(" ").upper()
    return t.zfill(2) if len(t) == 1 and t in "0123456789" else t


def amount_py(x):
    if x is None:
        return None
    t = x.strip(" ")
    if not AMOUNT_RULE.fullmatch(t):
        return None
    return Decimal(re.sub(r"[$,%]", "", t)).quantize(Decimal("0.01"))


def date_py(x):
    if x is None:
        return None
    t = x.strip(" ")
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?", t):
            return dt.datetime.strptime(t[:10], "%Y-%m-%d").date()
        if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", t):
            return dt.datetime.strptime(t, "%m/%d/%Y").date()
    except ValueError:
        return None
    return None


@settings(max_examples=8, deadline=None)
@given(CELLS)
def test_value_functions_follow_their_rules(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, x string")
    got = df.select("i", canon(F.col("x")).alias("c"), amount("x").alias("a"), parse_date("x").alias("d")).collect()
    for r in got:
        x = cells[r.i]
        assert r.c == canon_py(x), x
        assert r.a == amount_py(x), x
        assert r.d == date_py(x), x
