"""Ingest of raw rating, tag and movie tables: validation, quarantine, catalogue.

Each ingest reads with pinned types, removes exact repeats, sends rows that
break a rule to a quarantine table with the reasons, and writes the clean
table.  Both outputs are sets, so file order and late arrival do not matter,
and a rerun overwrites them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinechrono.operators.enrichment import catalogue

EARLIEST_VALID_TIME = "1995-01-01 00:00:00"


@dataclass(frozen=True)
class Ingested:
    clean: DataFrame
    quarantine: DataFrame


def _earliest() -> Column:
    return F.lit(EARLIEST_VALID_TIME).cast("timestamp_ntz")


def _known_movie(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Mark rows whose movie is in the catalogue (movieId is unique there)."""
    known = movies.select("movieId", F.lit(True).alias("__known")).dropDuplicates(["movieId"])
    return rows.join(known, "movieId", "left")


def _split(rows: DataFrame, reasons: list[tuple[Column, str]], columns: list[str]) -> Ingested:
    reason = F.concat_ws(",", *[F.when(cond, F.lit(label)) for cond, label in reasons])
    marked = rows.withColumn("reason", reason)
    clean = marked.filter(F.col("reason") == "").select(*columns)
    bad = marked.filter(F.col("reason") != "").select(*columns, "reason")
    return Ingested(clean, bad)


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> Ingested:
    """A rating row is bad when the rating is null, outside 0.5..5.0 or not a
    multiple of 0.5, when its time is before 1995, or its movie is unknown."""
    columns = ["userId", "movieId", "rating", "timestamp"]
    rows = _known_movie(ratings.dropDuplicates(), movies)
    r = F.col("rating")
    reasons = [
        (r.isNull(), "null_rating"),
        (r.isNotNull() & ((r < 0.5) | (r > 5.0)), "rating_out_of_range"),
        (r.isNotNull() & ((r * 2) != F.floor(r * 2)), "rating_not_half_step"),
        (F.col("timestamp") < _earliest(), "time_before_1995"),
        (F.col("__known").isNull(), "unknown_movie"),
    ]
    return _split(rows, reasons, columns)


def validate_tags(tags: DataFrame, movies: DataFrame) -> Ingested:
    """A tag row is bad when its movie is unknown or its time is before 1995;
    its text is never changed or judged here."""
    columns = ["userId", "movieId", "tag", "timestamp"]
    rows = _known_movie(tags.dropDuplicates(), movies)
    reasons = [
        (F.col("timestamp") < _earliest(), "time_before_1995"),
        (F.col("__known").isNull(), "unknown_movie"),
    ]
    return _split(rows, reasons, columns)


def movie_catalogue(movies: DataFrame) -> DataFrame:
    """movieId, title and genres_list: the catalogue every later job reads."""
    return catalogue(movies)
