"""What rating times tell: re-ratings, sittings, and a calendar with subtotals.

All take clean rating lines: ``user_id, title, rating, rated_at, file_name,
line_no``, each line once.  Lines without ``rated_at`` only count in the
calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.running import LATEST, with_earlier
from reelrank.storage import materialise

LINE_ORDER = ["rated_at", "file_name", "line_no"]
PAUSE_MINUTES = 30
# Levels of the calendar, by which of year, month and rating are summed over (4, 2 and 1).
CALENDAR_LEVELS = {0: "month_rating", 1: "month", 2: "year_rating", 3: "year", 6: "rating", 7: "all"}


def _seconds_between(first: str, last: str):
    return (F.unix_micros(last) - F.unix_micros(first)) / 1_000_000


def rerating_intervals(lines: DataFrame) -> DataFrame:
    """Each rating of a title that its user had rated before, with the rating before it and the time between.

    Lines of one user and exact title follow each other by time, then file
    and line.
    """
    timed = lines.where("rated_at is not null").select("user_id", "title", *LINE_ORDER, "rating")
    before = with_earlier(timed, ["user_id", "title"], LINE_ORDER, {"previous": (LATEST, F.struct(*LINE_ORDER, "rating"))})
    return before.where("previous is not null").select(
        "user_id",
        "title",
        "file_name",
        "line_no",
        F.col("previous.rated_at").alias("previous_rated_at"),
        "rated_at",
        _seconds_between("previous.rated_at", "rated_at").alias("gap_seconds"),
        F.col("previous.rating").alias("previous_rating"),
        "rating",
    )


def rating_sessions(lines: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Sittings of each user: lines that follow each other after at most ``pause_minutes``.

    Returns ``user_id, started_at, ended_at, n_ratings, n_titles,
    mean_rating``.  A user whose lines fill many tasks is no exception, which
    is why the sittings are found by their first lines and not by a session
    window, where one task would get all lines of a user.
    """
    # Written once, as sittings are found from their times alone and then counted from all of them.
    timed = materialise(lines.where("rated_at is not null").select("user_id", "title", "rated_at", "rating"), "timed-lines")
    times = timed.select("user_id", "rated_at").distinct()
    with_pause = with_earlier(times, ["user_id"], ["rated_at"], {"_previous": (LATEST, F.col("rated_at"))})
    follows = F.coalesce(_seconds_between("_previous", "rated_at") <= 60 * pause_minutes, F.lit(False))
    starts = with_pause.select("user_id", "rated_at", F.when(~follows, F.col("rated_at")).alias("_start"))
    started = with_earlier(starts, ["user_id"], ["rated_at"], {"_earlier": (LATEST, F.col("_start"))})
    sittings = started.select("user_id", "rated_at", F.coalesce("_start", "_earlier").alias("started_at"))
    return (
        timed.join(sittings, ["user_id", "rated_at"])
        .groupBy("user_id", "started_at")
        .agg(
            F.max("rated_at").alias("ended_at"),
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("title").alias("n_titles"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def utc_year(at: str):
    """The calendar year of a timestamp in UTC, whatever the session's time zone."""
    return F.year(F.to_utc_timestamp(at, F.current_timezone()))


def rating_calendar(lines: DataFrame) -> DataFrame:
    """Lines and users by year, month and stars, with all subtotals: ``level, year, month, rating, n_ratings, n_users``.

    Columns that a level does not group by are null, and so are year and
    month of lines without a time.
    """
    month = F.month(F.to_utc_timestamp("rated_at", F.current_timezone()))
    # Every level adds up one row per user and group instead of that user's lines.
    per_user = lines.groupBy(utc_year("rated_at").alias("year"), month.alias("month"), "rating", "user_id").agg(F.count(F.lit(1)).alias("n"))
    groups = [["year", "month", "rating"], ["year", "month"], ["year", "rating"], ["year"], ["rating"], []]
    level = F.element_at(F.create_map(*(F.lit(x) for pair in CALENDAR_LEVELS.items() for x in pair)), F.col("_level").cast("int"))
    return (
        per_user.groupingSets(groups, "year", "month", "rating")
        .agg(F.grouping_id().alias("_level"), F.sum("n").alias("n_ratings"), F.count_distinct("user_id").alias("n_users"))
        .select(level.alias("level"), "year", "month", "rating", "n_ratings", "n_users")
    )
