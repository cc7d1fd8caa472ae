"""Ratings as they stood at given moments, without comparing moments with all ratings.

A rating stands from its own time to that of the next event of the same user
and title, which replaces or deletes it.  How many stand, and their total,
changes by a known amount with each event, so running totals give both.

The latest rating that stands can be one that still does today, of which the
last one before the moment is the latest.  Or it ended later, and then it is
looked up by stretches of time: two to the n microseconds long, each within
one of twice the length.  The time for which a rating stood is cut into the
fewest such stretches, and a moment lies in only one of each length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.current import KEY, merge_events
from reelrank.operators.running import LATEST, TOTAL, Running, with_earlier
from reelrank.storage import materialise

EARLIEST = Running(F.min, F.least)
# Stretches of 2 to the 52 microseconds are over a hundred years long.
LENGTHS = 52


def _stretch(time: Column, length: Column) -> Column:
    return F.call_function("shiftright", time, length)


def _stretches(start: Column, end: Column) -> Column:
    """The fewest stretches that make up the time from ``start`` up to ``end``."""

    def of_length(length: Column) -> Column:
        # Whole stretches of this length inside; one at either end may have no place in a longer one.
        first = _stretch(start - 1, length) + 1
        last = _stretch(end, length)
        at_start = F.when((first % 2 != 0) & (first < last), F.struct(length.alias("length"), first.alias("place")))
        at_end = F.when((last % 2 != 0) & (first < last), F.struct(length.alias("length"), (last - 1).alias("place")))
        return F.array_compact(F.array(at_start, at_end))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LENGTHS)), of_length))


def _latest_first(title: Column, event: Column) -> Column:
    """A rating such that the smallest is the latest one; of equal times, that of the first title."""
    return F.struct(-event["has_time"], -event["micros"], title.alias("title"), event["rating"].alias("rating"), event["at"].alias("at"))


def ratings_at_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """What each request's user had rated by then, from events as :mod:`reelrank.operators.current` makes them.

    Returns ``request_id, user_id, requested_at, n_rated, mean_rating,
    last_title, last_rating, last_rated_at``.  Events at the very moment of
    the request count, and so do those without a time, as the oldest ones.
    """
    requests = requests.select("request_id", "user_id", "requested_at").dropDuplicates(["request_id"])
    moments = requests.select("user_id", F.unix_micros("requested_at").alias("time")).distinct()
    events = events.join(moments.select("user_id").distinct(), "user_id", "left_semi")
    ordered = with_earlier(events.distinct(), KEY, ["event"], {"previous": (LATEST, F.col("event"))})
    ordered = materialise(ordered, "events-in-order")

    def stands(event: str) -> Column:
        return F.coalesce(F.col(f"{event}.op") == "upsert", F.lit(False)).cast("int")

    def rating(event: str) -> Column:
        return F.when(stands(event) == 1, F.col(f"{event}.rating")).otherwise(0.0)

    lasting = merge_events(events).where("event.op = 'upsert'")
    steps = ordered.select(
        "user_id",
        F.col("event.micros").alias("time"),
        F.lit(0).alias("is_request"),
        "title",
        (stands("event") - stands("previous")).alias("more"),
        (rating("event") - rating("previous")).alias("added"),
    )
    latest = lasting.select("user_id", F.col("event.micros").alias("time"), _latest_first(F.col("title"), F.col("event")).alias("lasting"))
    # A request comes after all events of its moment.
    timeline = steps.unionByName(latest.withColumns({"is_request": F.lit(0), "title": F.lit("")}), allowMissingColumns=True)
    timeline = timeline.unionByName(moments.withColumns({"is_request": F.lit(1), "title": F.lit("")}), allowMissingColumns=True)
    values = {"n_rated": (TOTAL, F.col("more")), "total": (TOTAL, F.col("added")), "latest": (EARLIEST, F.col("lasting"))}
    standing = with_earlier(timeline, ["user_id"], ["time", "is_request", "title"], values).where("is_request = 1")

    place = ["user_id", "length", "place"]
    ended = (
        ordered.where(stands("previous") == 1)
        .select("user_id", _latest_first(F.col("title"), F.col("previous")).alias("ended"), F.explode(_stretches(F.col("previous.micros"), F.col("event.micros"))).alias("at"))
        .select("user_id", "at.*", "ended")
        .groupBy(*place)
        .agg(F.min("ended").alias("ended"))
    )
    asked = moments.withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(LENGTHS)))).withColumn("place", _stretch(F.col("time"), F.col("length")))
    # A moment has a row for each length, too many to be sent to every task, which Spark does not foresee.
    then = asked.hint("merge").join(ended, place).groupBy("user_id", "time").agg(F.min("ended").alias("ended"))
    last = F.least("latest", "ended")
    n_rated = F.coalesce("n_rated", F.lit(0)).cast("long")
    found = standing.join(then, ["user_id", "time"], "left").select(
        "user_id",
        "time",
        n_rated.alias("n_rated"),
        F.when(n_rated > 0, F.col("total") / n_rated).alias("mean_rating"),
        last["title"].alias("last_title"),
        last["rating"].alias("last_rating"),
        last["at"].alias("last_rated_at"),
    )
    return requests.withColumn("time", F.unix_micros("requested_at")).join(found, ["user_id", "time"]).select(*requests.columns, *found.columns[2:])
