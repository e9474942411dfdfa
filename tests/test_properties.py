"""Property tests: Spark column functions agree with plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from wattline.functions.names import name_key_text
from wattline.functions.parsing import parse_datetime, to_number

DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")

number_like = st.one_of(
    st.from_regex(DECIMAL, fullmatch=True),
    st.text(alphabet="0123456789.,eE+-dn/a N", max_size=8),
    st.sampled_from(["NaN", "inf", "Infinity", "", " 1", "1 ", "1_000", "0x1A", "12\n", "1e999"]),
)


def python_number(text: str) -> float | None:
    if not DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if abs(value) < float("inf") else None


@settings(max_examples=25, deadline=None)
@given(st.lists(number_like, min_size=1, max_size=40))
def test_to_number_matches_the_plain_decimal_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.n for r in df.select(to_number("v").alias("n")).collect()]
    assert got == [python_number(v) for v in values]


datetimes = st.builds(
    lambda y, m, d, h, mi, s, sep: f"{y:04d}-{m:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}",
    st.integers(1900, 2100),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 25),
    st.integers(0, 61),
    st.integers(0, 61),
    st.sampled_from(["T", " "]),
)


def python_datetime(text: str) -> dt.datetime | None:
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


@settings(max_examples=20, deadline=None)
@given(st.lists(datetimes, min_size=1, max_size=40))
def test_parse_datetime_accepts_exactly_valid_calendar_times(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(parse_datetime("v").alias("t")).collect()]
    assert got == [python_datetime(v) for v in values]


words = st.text(alphabet="abcdefghijklmnopqrstuvwxyzñáéíóúü ", min_size=1, max_size=12)


@settings(max_examples=200, deadline=None)
@given(words, st.sampled_from(["", " 1", " 12", " G2", " CC", " CC 3", " CC4"]))
def test_name_key_ignores_case_accents_and_unit_suffixes(word, suffix):
    plain = "".join(
        ch for ch in unicodedata.normalize("NFKD", word) if not unicodedata.combining(ch)
    )
    key = name_key_text(word + suffix)
    assert key == name_key_text(plain.upper() + suffix)
    assert key == key.strip()
