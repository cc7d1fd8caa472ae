"""Reading comma-separated landing files as text, then typing and indexing them."""

from __future__ import annotations

import tempfile

from reelrank.operators.encoding import cast_ratings, fit_item_index
from reelrank.sources.tables import read_ratings_text

# A made-up landing file: quoted titles with commas, an apostrophe, a
# repeated line and a malformed rating.
LANDING_CSV = """userId,title,rating
1,"Harbour, The (1994)",5
2,"Harbour, The (1994)",3
2,"Harbour, The (1994)",3
1,Zinc (2001),4
3,l'Aube (1988),oops
"""


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="reelrank-csv-")
    with open(f"{folder}/ratings.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_lines_are_read_as_text_with_header_names(spark):
    lines = read_ratings_text(spark, _write(LANDING_CSV), file_format="csv", header=True, sep=",")
    assert lines.columns == ["userId", "title", "rating"]
    assert all(t == "string" for _, t in lines.dtypes)
    rows = lines.collect()
    assert len(rows) == 5
    assert sum(1 for r in rows if r["title"] == "Harbour, The (1994)") == 3


def test_typing_turns_bad_text_into_null_and_keeps_repeats(spark):
    lines = read_ratings_text(spark, _write(LANDING_CSV), file_format="csv")
    typed = cast_ratings(lines, user_col="userId", rating_col="rating").collect()
    assert len(typed) == 5
    assert [r["rating"] for r in typed if r["title"] == "l'Aube (1988)"] == [None]
    assert sorted(r["user_id"] for r in typed) == [1, 1, 2, 2, 3]


def test_index_orders_by_frequency_then_code_point(spark):
    lines = read_ratings_text(spark, _write(LANDING_CSV), file_format="csv")
    dictionary = {r["title"]: (r["item_id"], r["n"]) for r in fit_item_index(lines).collect()}
    assert dictionary == {
        "Harbour, The (1994)": (0, 3),
        "Zinc (2001)": (1, 1),
        "l'Aube (1988)": (2, 1),
    }


def test_separator_is_a_parameter(spark):
    lines = read_ratings_text(spark, _write(LANDING_CSV.replace(",", ";")), file_format="csv", sep=";")
    assert lines.columns == ["userId", "title", "rating"]
    assert lines.count() == 5
