"""Rated tag events: tags joined to ratings, relevance, catalogue and watch time.

Only tag events whose user rated the movie are kept; the rating is the label
source and the pair's earliest tag or rating time is when the movie was
watched.  Every join here is keyed by (user, movie) or by movie, never by user
alone, so a heavy user spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinechrono.config import FeatureConfig
from cinechrono.functions.text import split_pipe_list
from cinechrono.operators.relevance import attach_relevance
from cinechrono.operators.scan import global_numbering


def distinct_tag_events(tags: DataFrame) -> DataFrame:
    """Distinct tag rows.  De-duplication runs before any placement by pair:
    partial aggregation collapses copies inside each input partition, so a
    large group of copies never reaches one task whole."""
    return tags.dropDuplicates().withColumnRenamed("timestamp", "tag_time")


def catalogue(movies: DataFrame) -> DataFrame:
    """movieId, title and the genre list (literal pipe split, empties dropped,
    repeats once, case kept; null genres give a null list)."""
    return movies.select("movieId", "title", split_pipe_list(F.col("genres")).alias("genres_list"))


def tag_rating_join(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct tag rows x distinct rated rows of the same (user, movie)."""
    rated = (
        ratings.filter(F.col("rating").isNotNull())
        .dropDuplicates()
        .withColumnRenamed("timestamp", "rating_time")
    )
    return distinct_tag_events(tags).join(rated, ["userId", "movieId"], "inner").select(
        "userId", "movieId", "tag", "tag_time", "rating", "rating_time"
    )


def rated_tag_rows(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rows of ``enrich_tags`` without the columns its further joins add:
    distinct tag rows times the distinct non-null rating values of the same
    (user, movie).  Relevance and catalogue joins never add or drop rows, so
    jobs that only count words need nothing else."""
    rated = ratings.filter(F.col("rating").isNotNull()).select("userId", "movieId", "rating").distinct()
    return distinct_tag_events(tags).join(rated, ["userId", "movieId"], "inner").select(
        "userId", "movieId", "tag", "tag_time", "rating"
    )


def tag_movie_join(tags: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return (
        tag_rating_join(tags, ratings)
        .join(catalogue(movies), "movieId", "left")
        .select("userId", "movieId", "tag", "tag_time", "rating", "title", "genres_list")
    )


def watch_time(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per rated (user, movie) pair: the earliest of its tag and rating times."""
    return (
        tag_rating_join(tags, ratings)
        .groupBy("userId", "movieId")
        .agg(
            F.min("tag_time").alias("first_tag_time"),
            F.min("rating_time").alias("rating_time"),
            F.count_distinct(F.struct("tag", "tag_time")).alias("n_tags"),
        )
        .select(
            "userId",
            "movieId",
            F.least("first_tag_time", "rating_time").alias("watch_time"),
            "first_tag_time",
            "rating_time",
            "n_tags",
        )
    )


def tags_ordered(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated tag events numbered in display order: time ascending, then user and
    movie descending, then tag (nulls first) and rating.

    The numbering sorts ranges of the order in parallel (see
    ``operators.scan.global_numbering``), so no single task sorts the whole
    table, and a day holding many events is split between tasks.
    """
    rows = tag_rating_join(tags, ratings).select("userId", "movieId", "tag", "tag_time", "rating")
    order = [
        F.col("tag_time").asc(),
        F.col("userId").desc(),
        F.col("movieId").desc(),
        F.col("tag").asc_nulls_first(),
        F.col("rating").asc(),
    ]
    numbered = global_numbering(rows, order, "position")
    return numbered.select("position", "userId", "movieId", "tag", "tag_time", "rating")


def enrich_tags(
    tags: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    relevant: DataFrame,
    cfg: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Rated tag events with relevance, rating, catalogue entry and watch time.

    One row per distinct tag row and distinct rating value of its pair.  The
    tag/rating join and the watch-time window share one (user, movie)
    partitioning; relevance and catalogue are then attached by movie.
    """
    rated = (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("userId", "movieId", "rating")
        .agg(F.min("timestamp").alias("rating_time"))
    )
    pair = Window.partitionBy("userId", "movieId")
    events = (
        distinct_tag_events(tags)
        .join(rated, ["userId", "movieId"], "inner")
        .withColumn(
            "watch_time",
            F.least(F.min("tag_time").over(pair), F.min("rating_time").over(pair)),
        )
    )
    events = attach_relevance(events, relevant)
    events = events.join(catalogue(movies), "movieId", "left")
    return events.select(
        "userId",
        "movieId",
        "tag",
        "tag_time",
        "rating",
        "relevance",
        F.coalesce(F.col("relevance"), F.lit(cfg.relevance_fill)).alias("relevance_filled"),
        "title",
        "genres_list",
        "watch_time",
    )


# Reference SQL (DuckDB dialect) over the raw tables, compared by the tests.

GENRES_LIST_SQL = (
    "list_filter(list_filter(string_split(genres, '|'), lambda x: x <> ''), "
    "lambda x, i: list_position(list_filter(string_split(genres, '|'), lambda y: y <> ''), x) = i)"
)

TAG_RATING_JOIN_SQL = """
SELECT t.userId, t.movieId, t.tag, t.timestamp AS tag_time, r.rating, r.timestamp AS rating_time
FROM (SELECT DISTINCT * FROM tags) t
JOIN (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL) r USING (userId, movieId)
"""

TAG_MOVIE_JOIN_SQL = f"""
SELECT j.userId, j.movieId, j.tag, j.tag_time, j.rating, m.title, {GENRES_LIST_SQL} AS genres_list
FROM ({TAG_RATING_JOIN_SQL}) j LEFT JOIN movies m USING (movieId)
"""

WATCH_TIME_SQL = f"""
SELECT userId, movieId, least(min(tag_time), min(rating_time)) AS watch_time, min(tag_time) AS first_tag_time,
       min(rating_time) AS rating_time, count(DISTINCT (tag, tag_time)) AS n_tags
FROM ({TAG_RATING_JOIN_SQL}) GROUP BY userId, movieId
"""

TAGS_ORDERED_SQL = f"""
SELECT row_number() OVER (ORDER BY tag_time, userId DESC, movieId DESC, tag NULLS FIRST, rating) AS position,
       userId, movieId, tag, tag_time, rating
FROM ({TAG_RATING_JOIN_SQL})
"""

TAG_ENRICHMENT_SQL = f"""
WITH g AS (
  SELECT s.movieId, t.tag, s.relevance
  FROM (SELECT *, avg(relevance) OVER (PARTITION BY movieId) AS a FROM genome_scores) s
  LEFT JOIN genome_tags t USING (tagId) WHERE s.relevance >= s.a),
r AS (SELECT userId, movieId, rating, min(timestamp) AS rating_time FROM ratings
      WHERE rating IS NOT NULL GROUP BY ALL),
e AS (SELECT t.userId, t.movieId, t.tag, t.timestamp AS tag_time, r.rating, r.rating_time
      FROM (SELECT DISTINCT * FROM tags) t JOIN r USING (userId, movieId)),
w AS (SELECT *, least(min(tag_time) OVER p, min(rating_time) OVER p) AS watch_time
      FROM e WINDOW p AS (PARTITION BY userId, movieId))
SELECT w.userId, w.movieId, w.tag, w.tag_time, w.rating, g.relevance,
       coalesce(g.relevance, 0.01) AS relevance_filled, m.title, {GENRES_LIST_SQL} AS genres_list, w.watch_time
FROM w LEFT JOIN g ON w.movieId = g.movieId AND w.tag IS NOT DISTINCT FROM g.tag
LEFT JOIN movies m ON m.movieId = w.movieId
"""
