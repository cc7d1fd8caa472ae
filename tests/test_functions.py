"""Parsing and hash-draw expressions on hand-written edge cases."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from reelrank.functions import draw, hash32, parse_rating, parse_user_id

# Made-up user references and star texts, including deliberately malformed ones.
USER_CASES = [
    ("17", 17),
    ("0017", 17),
    ("+17", 17),
    ("17.0", 17),
    ("17.000", 17),
    (" 17 ", 17),
    ("\t17\n", 17),
    ("-0", 0),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None),
    ("-5", None),
    ("17.5", None),
    ("u17", None),
    ("17,5", None),
    ("1e3", None),
    ("", None),
    ("   ", None),
    ("anonymous", None),
    ("17 ", None),
    ("١٧", None),
    (None, None),
]

RATING_CASES = [
    ("4", 4.0),
    ("4.0", 4.0),
    (" 3.5 ", 3.5),
    ("0017.50", 17.5),
    ("10", 10.0),
    ("-1", -1.0),
    ("0", 0.0),
    ("3,5", None),
    ("five", None),
    ("4.5.1", None),
    ("NaN", None),
    ("Infinity", None),
    ("1e1", None),
    (".5", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", USER_CASES)
def test_parse_user_id(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_user_id("t").alias("v")).first()["v"] == expected


@pytest.mark.parametrize("text,expected", RATING_CASES)
def test_parse_rating(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_rating("t").alias("v")).first()["v"] == expected


def _python_hash(seed, salt, *keys):
    text = "|".join([str(seed), salt, *[str(k) for k in keys]])
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def test_hash_and_draw_match_a_plain_md5(spark):
    rows = [("landing/a.csv", 2), ("landing/b.csv", 3), ("é, the (1990)", 10**6)]
    df = spark.createDataFrame(rows, "f string, n int")
    got = df.select(hash32(42, "row", ["f", "n"]).alias("h"), draw(42, "row", ["f", "n"]).alias("d")).collect()
    for (f, n), r in zip(rows, got):
        assert r["h"] == _python_hash(42, "row", f, n)
        assert r["d"] == pytest.approx(r["h"] / 2**32)
        assert 0.0 <= r["d"] < 1.0


def test_draw_is_independent_of_partitioning(spark):
    df = spark.range(0, 2000).withColumn("d", draw(7, "x", ["id"]))
    a = sorted(df.collect())
    b = sorted(df.repartition(13).collect())
    assert a == b
    mean = df.agg(F.avg("d")).first()[0]
    assert 0.45 < mean < 0.55
