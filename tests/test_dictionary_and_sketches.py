"""Unknown titles and item ids are errors; sketched title counts keep their bounds."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from reelrank.operators.encoding import decode_items, encode_items
from reelrank.operators.sketches import approx_top_titles


@pytest.fixture
def dictionary(spark):
    return spark.createDataFrame([(0, "Heat (1995)"), (1, "Big (1988)")], "item_id long, title string")


def test_known_titles_and_ids_go_both_ways(spark, dictionary):
    lines = spark.createDataFrame([("Big (1988)",), ("Heat (1995)",), ("Big (1988)",), (None,)], "title string")
    encoded = encode_items(lines, dictionary)
    assert Counter(r["item_id"] for r in encoded.collect()) == {1: 2, 0: 1, None: 1}
    assert {tuple(r) for r in decode_items(encoded, dictionary).collect()} == {(0, "Heat (1995)"), (1, "Big (1988)")}


def test_an_unknown_title_is_an_error(spark, dictionary):
    with pytest.raises(Exception, match="title not in the item dictionary: Up"):
        encode_items(spark.createDataFrame([("Up (2009)",)], "title string"), dictionary).collect()


def test_an_unknown_item_id_is_an_error(spark, dictionary):
    with pytest.raises(Exception, match="item id not in the item dictionary: 9"):
        decode_items(spark.createDataFrame([(9,)], "item_id long"), dictionary).collect()


def test_frequent_titles_are_found_within_the_error_bound(spark):
    rng = random.Random(5)
    titles = [f"Film {int(rng.paretovariate(0.6))}" for _ in range(40_000)]
    counts, total = Counter(titles), len(titles)
    lines = spark.createDataFrame([(t,) for t in titles], "title string").repartition(7)
    found = {r["title"]: r["n_est"] for r in approx_top_titles(lines, 0.01).collect()}
    assert {t for t, n in counts.items() if n >= 0.01 * total} <= set(found)
    assert all(counts[t] >= 0.009 * total and abs(n - counts[t]) <= 0.001 * total for t, n in found.items())
