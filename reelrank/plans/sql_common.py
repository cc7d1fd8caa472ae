"""Shared SQL text for the reference queries that test the jobs.

The reference queries restate, in plain SQL over the input tables (one view
per table, named like the table), what a job returns; tests run them on
DuckDB and compare results with the Spark jobs.  They are written for
clarity, not speed: windows over whole groups, unrolled fixpoints.

``RATINGS_PRELUDE`` opens a ``WITH RECURSIVE`` list defining:

* ``typed``        every line, user id and rating parsed, ingestion time kept
* ``dict``         the item dictionary (item_id, title, n)
* ``interactions`` typed lines with item ids (the loader's output)
* ``usable``       interactions with a user id and a rating

``KCORE_ROUNDS`` continues the list; it needs ``kcore_input(user_id,
item_id)`` and ``ks(k)`` defined before it and defines ``kcore_final(k,
user_id, item_id, w)`` and ``kcore_stats(k, rounds)``.  Each round carries
one marker row (null user) so that empty rounds are still counted.
"""

# ASCII white space trimmed before parsing: space, tab, LF, CR, FF, VT.
TRIM_SET = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

RATINGS_PRELUDE = (
    r"""
WITH RECURSIVE
trimmed AS (
    SELECT *,
           trim(user_ref, """
    + TRIM_SET
    + r""") AS u_txt,
           trim(rating, """
    + TRIM_SET
    + r""") AS r_txt
    FROM rating_rows
),
typed AS (
    SELECT CASE
             WHEN regexp_full_match(u_txt, '[+-]?[0-9]+(\.0+)?')
              AND TRY_CAST(regexp_extract(u_txt, '^[+-]?([0-9]+)', 1) AS BIGINT) IS NOT NULL
              AND (NOT starts_with(u_txt, '-')
                   OR TRY_CAST(regexp_extract(u_txt, '^[+-]?([0-9]+)', 1) AS BIGINT) = 0)
             THEN TRY_CAST(regexp_extract(u_txt, '^[+-]?([0-9]+)', 1) AS BIGINT)
           END AS user_id,
           title,
           CASE WHEN regexp_full_match(r_txt, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(r_txt AS DOUBLE) END AS rating,
           rated_at, file_name, line_no, ingested_at, user_ref, rating AS rating_text
    FROM trimmed
),
dict AS (
    SELECT CAST(row_number() OVER (ORDER BY n DESC, title) - 1 AS BIGINT) AS item_id, title, n
    FROM (SELECT title, count(*) AS n FROM rating_rows GROUP BY title)
),
interactions AS (
    SELECT t.user_id, d.item_id, t.title, t.rating, t.rated_at, t.file_name, t.line_no
    FROM typed t JOIN dict d ON t.title = d.title
),
usable AS (
    SELECT * FROM interactions WHERE user_id IS NOT NULL AND rating IS NOT NULL
)"""
)

KCORE_ROUNDS = r""",
kcore_edges AS (
    SELECT user_id, item_id, count(*) AS w FROM kcore_input GROUP BY user_id, item_id
),
kcore_rounds(k, rnd, user_id, item_id, w, done) AS (
    SELECT k, 0, user_id, item_id, w, false FROM kcore_edges, ks
    UNION ALL
    SELECT k, 0, NULL, NULL, 0, false FROM ks
    UNION ALL
    SELECT k, rnd, user_id, item_id, w, done FROM (
        SELECT k, rnd + 1 AS rnd, user_id, item_id, w, ideg,
               count(*) FILTER (WHERE user_id IS NOT NULL AND ideg <= k) OVER (PARTITION BY k) = 0 AS done
        FROM (
            SELECT *, sum(w) OVER (PARTITION BY k, item_id) AS ideg
            FROM (
                SELECT k, rnd, user_id, item_id, w, sum(w) OVER (PARTITION BY k, user_id) AS udeg
                FROM kcore_rounds WHERE NOT done
            )
            WHERE udeg > k OR user_id IS NULL
        )
    )
    WHERE ideg > k OR user_id IS NULL
),
kcore_stats AS (
    SELECT k, CAST(max(rnd) AS INTEGER) AS rounds FROM kcore_rounds GROUP BY k
),
kcore_final AS (
    SELECT r.k, r.user_id, r.item_id, r.w
    FROM kcore_rounds r JOIN kcore_stats s ON r.k = s.k AND r.rnd = s.rounds
    WHERE r.user_id IS NOT NULL
)"""


# Continues a WITH list that defines ``prepared`` (a split table) and
# ``recs(user_id, rank, item_id, ...)``; defines ``metrics(k, ndcg,
# precision, recall, map)`` for k = 1..100 averaged over all users of
# ``prepared``.
RANKING_METRICS_TAIL = """,
rel AS (SELECT DISTINCT user_id, item_id FROM prepared WHERE split = 'test'),
g AS (SELECT user_id, count(*) AS g FROM rel GROUP BY user_id),
hits AS (
    SELECT r.user_id, r.rank, g.g, row_number() OVER (PARTITION BY r.user_id ORDER BY r.rank) AS j
    FROM recs r JOIN rel x ON r.user_id = x.user_id AND r.item_id = x.item_id JOIN g ON r.user_id = g.user_id
),
n_users AS (SELECT count(DISTINCT user_id)::DOUBLE AS n FROM prepared),
cutoffs AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, 101)),
per_k AS (
    SELECT c.k,
           coalesce(sum(1e0 / log2(h.rank + 1) /
               (SELECT sum(1e0 / log2(i + 1)) FROM range(1, least(h.g, c.k) + 1) t(i))), 0) AS ndcg_sum,
           coalesce(count(h.rank), 0) AS hit_count,
           coalesce(sum(1e0 / h.g), 0) AS recall_sum,
           coalesce(sum(h.j::DOUBLE / h.rank / least(h.g, c.k)), 0) AS map_sum
    FROM cutoffs c LEFT JOIN hits h ON h.rank <= c.k
    GROUP BY c.k
),
metrics AS (
    SELECT k, ndcg_sum / n AS ndcg, hit_count / k / n AS precision, recall_sum / n AS recall, map_sum / n AS map
    FROM per_k, n_users
)"""


def draw_sql(salt: str, keys: str, seed: int = 42) -> str:
    """SQL text of the seeded hash draw on [0, 1) for comma-separated key SQL."""
    return f"({hash_sql(salt, keys, seed)} / 4294967296e0)"


def hash_sql(salt: str, keys: str, seed: int = 42) -> str:
    """SQL text of the unsigned 32-bit hash of ``seed|salt|keys``."""
    return f"CAST(('0x' || substr(md5(concat_ws('|', '{seed}', '{salt}', {keys})), 1, 8)) AS BIGINT)"
