"""Cleaning by type against a plain-Python version of its rules, on random rows.

The random rows are invented by the property generator.
"""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nixtamal.functions.text import UNICODE_WHITESPACE
from nixtamal.operators.cleaning import clean_table

TEXTS = st.one_of(st.none(), st.text(alphabet=list("ab ") + list(UNICODE_WHITESPACE[:6]) + ["　", "é"], max_size=5))
NUMBERS = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
LONGS = st.one_of(st.none(), st.integers(min_value=-(2**40), max_value=2**40))
ROW = st.tuples(LONGS, TEXTS, NUMBERS, st.none())


def brute(rows):
    def present(v):
        return v is not None and not (isinstance(v, float) and math.isnan(v))

    has = [any(present(r[i]) for r in rows) for i in range(4)]
    out = []
    for year, text, sales, empty in rows:
        out.append((
            (0 if year is None else year) if has[0] else year,
            ("N/D" if text is None else text.strip(UNICODE_WHITESPACE)) if has[1] else text,
            (int(sales) if present(sales) else 0) if has[2] else None,
            None,
        ))
    return sorted(out, key=str)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=20))
def test_clean_table_matches_rules(spark, rows):
    df = spark.createDataFrame(rows, "year long, note string, sales double, empty string")
    got = sorted((tuple(r) for r in clean_table(df).collect()), key=str)
    assert got == brute(rows)
