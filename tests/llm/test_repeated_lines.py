"""Dropping lines that documents share, against a plain version in Python."""

from __future__ import annotations

import random
from collections import defaultdict

from reelrank.llm.repeated_lines import WHITE_SPACE, drop_repeated_lines

SCHEMA = "doc_id long, text string, lines int"
MENU = "Home | About us | Contact"


def plain(rows):
    """Expected ``doc_id, text, n_lines, n_dropped`` by keeping all lines in memory."""

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(WHITE_SPACE))

    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == own]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def found(spark, rows):
    result = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert result.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    return sorted(map(tuple, result.collect()), key=str)


def test_shared_lines_stay_in_the_last_document(spark):
    rows = [
        (1, f"{MENU}\nfirst\n\t{MENU.upper()} ", 0),
        (2, f"second\n{MENU}", 0),
        (3, f"{MENU}\nthird\n{MENU}", 0),
        (4, "Home\nshort lines stay", 0),
    ]
    assert found(spark, rows) == [(1, "first", 3, 2), (2, "second", 2, 1), (3, rows[2][1], 3, 0), (4, rows[3][1], 2, 0)]


def test_case_counts_beyond_ascii_and_length_is_in_code_points(spark):
    upper, lower = "ÉCOLE PUBLIQUE DU NORD", "école publique du nord"
    emoji = "\U0001f600" * 19
    rows = [(1, upper, 0), (2, lower, 0), (3, upper, 0), (4, emoji, 0), (5, emoji, 0), (6, emoji, 0)]
    assert all(dropped == 0 for *_, dropped in found(spark, rows))


def test_repeated_rows_nulls_and_random_texts(spark):
    draw = random.Random(1)
    lines = [f"line {n} of the shared ones" for n in range(12)] + ["", " ", "short", " padded with no-break space"]
    rows = [(n, "\n".join(draw.choices(lines, k=draw.randrange(1, 9))), n) for n in range(60)]
    rows += rows[:5] + [(None, lines[0], 1), (None, lines[1], 2), (7, lines[2], 3), (100, None, 4), (101, "", 5)]
    rows.append((102, "\n".join(f"{lines[0]}\nown line {n} of a very long text" for n in range(5000)), 6))
    assert found(spark, rows) == plain(rows)


def test_lines_in_most_documents(spark):
    rows = [(n, f"{MENU}\nthis one is only in document {n}", 0) for n in range(30_000)]
    result = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert result.where("n_dropped = 1").count() == 29_999
    assert [r["doc_id"] for r in result.where("n_dropped = 0").collect()] == [29_999]


def test_empty_table(spark):
    assert found(spark, []) == []
