"""Matching title spellings to catalogue films.

Files spell titles in upper or lower case, with white space around them, and
with accents that are part of a letter or follow it.  Two spellings are the
same title if nothing else differs.  Unicode's rules for this are applied to
distinct titles only, which are few beside the lines that hold them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def title_key(title: Column) -> Column:
    """What all spellings of a title have in common; null for null."""

    def common(titles: pd.Series) -> pd.Series:
        from unicodedata import normalize

        # Case folding may leave marks in another order, hence the second pass.
        return titles.map(lambda t: None if t is None else normalize("NFC", normalize("NFD", t.strip()).casefold()))

    return F.pandas_udf(common, "string")(title)


def match_titles(titles: DataFrame, movies: DataFrame) -> DataFrame:
    """Each row of ``titles`` with every film of ``movies`` that its ``title`` names.

    Adds ``movie_id`` and ``catalogue_title``, the film's title as the
    catalogue has it.  A title that several films share gives a row for each,
    and one that no film has a single row with nulls.
    """
    films = movies.select(title_key(F.col("title")).alias("_key"), "movie_id", F.col("title").alias("catalogue_title"))
    return titles.withColumn("_key", title_key(F.col("title"))).join(films, "_key", "left").drop("_key")


def match_titles_to_catalogue(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Every exact title of rating lines with its films, and ``n_lines``, the distinct lines that hold it."""
    counts = lines.select("title", "file_name", "line_no").distinct().groupBy("title").agg(F.count(F.lit(1)).alias("n_lines"))
    return match_titles(counts, movies).select("title", "movie_id", "catalogue_title", "n_lines")


def genre_charts(ratings: DataFrame, movies: DataFrame, length: int = 10, more_than: int = 10) -> DataFrame:
    """The ``length`` best-rated films of every genre: ``genre, rank, movie_id, title, n_ratings, mean_rating``.

    ``ratings`` count for every film that their title names, in any spelling.
    Films need ``more_than`` ratings.  Ties go to the film with more ratings,
    then to the smaller id.
    """
    by_title = ratings.groupBy("title").agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    rated = (
        match_titles(by_title, movies)
        .where("movie_id is not null")
        .groupBy("movie_id")
        .agg(F.sum("n").alias("n_ratings"), F.round(F.sum("total") / F.sum("n"), 9).alias("mean_rating"))
        .where(F.col("n_ratings") > more_than)
    )
    genres = F.array_distinct(F.transform(F.split("genres", r"\|"), lambda g: F.regexp_replace(g, r"(?U)^\s+|\s+$", "")))
    listed = movies.select("movie_id", "title", F.explode(genres).alias("genre")).where("genre not in ('', '(no genres listed)')")
    order = Window.partitionBy("genre").orderBy(F.desc("mean_rating"), F.desc("n_ratings"), "movie_id")
    ranked = listed.join(rated, "movie_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
    return ranked.select("genre", "rank", "movie_id", "title", "n_ratings", "mean_rating")
