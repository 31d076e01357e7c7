"""Genome relevance: which genome tags fit a movie, and relevance on tag events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinechrono.config import FeatureConfig
from cinechrono.functions.timeops import time_bucket
from cinechrono.operators.lookup import bounded_rows
from cinechrono.operators.scan import ordered_scan
from cinechrono.operators.words import CLEAN_TOKENS_SQL, LEMMA_MAP_CTE, TextRules

# Largest genome tag list joined by broadcast; larger lists are shuffled.
MAX_BROADCAST_GENOME_TAGS = 100_000


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if bounded_rows(df.select(F.lit(1)), max_rows) is not None else df


def movie_mean_relevance(genome_scores: DataFrame) -> DataFrame:
    return genome_scores.groupBy("movieId").agg(
        F.avg("relevance").alias("avg_relevance"), F.count(F.lit(1)).alias("n_tags")
    )


def genome_relevance(genome_scores: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Score rows at or above their movie's mean relevance, with the tag text.

    The mean of equal numbers can round to just above them, so rows with the
    movie's highest relevance always stay.

    A scored movie has one row per genome tag, so the per-movie window is
    bounded by the size of the genome and needs no skew handling.
    """
    per_movie = Window.partitionBy("movieId")
    bounds = {"avg_relevance": F.avg("relevance").over(per_movie), "__highest": F.max("relevance").over(per_movie)}
    kept = genome_scores.withColumns(bounds).filter(
        F.col("relevance") >= F.least("avg_relevance", "__highest")
    )
    names = broadcast_if_bounded(genome_tags.select("tagId", "tag"), MAX_BROADCAST_GENOME_TAGS)
    return kept.join(names, "tagId", "left").select(
        "movieId", "tagId", "tag", "relevance", "avg_relevance"
    )


def genome_tags_left(genome_tags: DataFrame, genome_scores: DataFrame) -> DataFrame:
    """Every genome tag with all its scores; tags without scores kept once."""
    return genome_tags.join(genome_scores, "tagId", "left").select("tagId", "tag", "movieId", "relevance")


def attach_relevance(events: DataFrame, relevant: DataFrame, tag_col: str = "tag") -> DataFrame:
    """Left-join relevance on movie and *raw* tag text (exact; null matches null)."""
    r = relevant.select(
        F.col("movieId").alias("__g_movie"), F.col("tag").alias("__g_tag"), "relevance"
    )
    cond = (F.col("movieId") == F.col("__g_movie")) & F.col(tag_col).eqNullSafe(F.col("__g_tag"))
    return events.join(r, cond, "left").drop("__g_movie", "__g_tag")


def tag_relevance_join(tags: DataFrame, relevant: DataFrame) -> DataFrame:
    joined = attach_relevance(tags.dropDuplicates(), relevant)
    return joined.select("userId", "movieId", "tag", "timestamp", "relevance")


def relevance_fill(with_relevance: DataFrame, fill: float = 0.01) -> DataFrame:
    return with_relevance.withColumn(
        "relevance_filled", F.coalesce(F.col("relevance"), F.lit(fill))
    )


def word_relevance_over_time(tags: DataFrame, rules: TextRules, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """How well each word fits a movie at each time it is used: the share of the
    movie's tag events so far that have the word.

    Every distinct tag row is an event, also one without words, and events of the
    same time count together.  Events are first counted per movie and time, and
    per word there; running sums over these counts split a busy movie's or word's
    history into slices of time."""
    events = tags.dropDuplicates().select("movieId", F.col("timestamp").alias("time"), "tag")
    used = events.select("movieId", "time", F.explode(F.array_distinct(rules.tokens(F.col("tag")))).alias("word"))
    day = time_bucket(F.col("time"), cfg.bucket_seconds)
    n = F.count("*").alias("n")
    so_far = ordered_scan(events.groupBy("movieId", "time").agg(n), ["movieId"], [F.col("time")], day, sums={"n_events": F.col("n")})
    with_word = used.groupBy("movieId", "word", "time").agg(n)
    with_word = ordered_scan(with_word, ["movieId", "word"], [F.col("time")], day, sums={"n_used": F.col("n")})
    met = with_word.drop("n").join(so_far.drop("n"), ["movieId", "time"])
    return met.select("movieId", "time", "word", "n_events", "n_used", (F.col("n_used") / F.col("n_events")).alias("relevance"))


# Reference SQL (DuckDB dialect) over the raw tables, compared by the tests.

GENOME_RELEVANCE_SQL = """
WITH s AS (SELECT *, avg(relevance) OVER (PARTITION BY movieId) AS avg_relevance,
  max(relevance) OVER (PARTITION BY movieId) AS highest FROM genome_scores)
SELECT s.movieId, s.tagId, t.tag, s.relevance, s.avg_relevance
FROM s LEFT JOIN genome_tags t USING (tagId) WHERE s.relevance >= least(s.avg_relevance, s.highest)
"""

MOVIE_MEAN_RELEVANCE_SQL = """
SELECT movieId, avg(relevance) AS avg_relevance, count(*) AS n_tags FROM genome_scores GROUP BY movieId
"""

GENOME_TAGS_LEFT_SQL = """
SELECT t.tagId, t.tag, s.movieId, s.relevance FROM genome_tags t LEFT JOIN genome_scores s USING (tagId)
"""

TAG_RELEVANCE_JOIN_SQL = f"""
WITH g AS ({GENOME_RELEVANCE_SQL}),
t AS (SELECT DISTINCT userId, movieId, tag, timestamp FROM tags)
SELECT t.userId, t.movieId, t.tag, t.timestamp, g.relevance
FROM t LEFT JOIN g ON t.movieId = g.movieId AND t.tag IS NOT DISTINCT FROM g.tag
"""

RELEVANCE_FILL_SQL = f"""
SELECT *, coalesce(relevance, 0.01) AS relevance_filled FROM ({TAG_RELEVANCE_JOIN_SQL})
"""

WORD_RELEVANCE_OVER_TIME_SQL = f"""
WITH {LEMMA_MAP_CTE},
ev AS (SELECT movieId, timestamp AS time, {CLEAN_TOKENS_SQL} AS tokens FROM (SELECT DISTINCT * FROM tags), lm),
used AS (SELECT movieId, time, unnest(list_distinct(tokens)) AS word FROM ev),
uses AS (SELECT DISTINCT movieId, time, word FROM used)
SELECT *, n_used / n_events AS relevance FROM (
  SELECT movieId, time, word,
         (SELECT count(*) FROM ev WHERE ev.movieId = uses.movieId AND ev.time <= uses.time) AS n_events,
         (SELECT count(*) FROM used u WHERE u.movieId = uses.movieId AND u.word = uses.word AND u.time <= uses.time) AS n_used
  FROM uses)
"""
