"""Parsing expressions agree with a plain restatement of the rules on random text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.functions.parse import ASCII_WHITESPACE, parse_rating, parse_user_id

MAX_ID = 2**63 - 1
ALPHABET = st.sampled_from(list("0123456789+-.,eE uU\t\n\r\x0b\x0c ٣ x"))
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=24)), min_size=50, max_size=120)


def expected_user(text):
    if text is None:
        return None
    t = text.strip(ASCII_WHITESPACE)
    if not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", t, flags=re.ASCII):
        return None
    value = int(re.match(r"[+-]?([0-9]+)", t).group(1))
    if value > MAX_ID or (t.startswith("-") and value != 0):
        return None
    return value


def expected_rating(text):
    if text is None:
        return None
    t = text.strip(ASCII_WHITESPACE)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t, flags=re.ASCII):
        return None
    return float(t)


@settings(max_examples=6, deadline=None)
@given(TEXTS)
def test_parsers_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_user_id("t").alias("u"), parse_rating("t").alias("r")).collect()
    for row in got:
        assert row["u"] == expected_user(row["t"]), row["t"]
        assert row["r"] == expected_rating(row["t"]), row["t"]
