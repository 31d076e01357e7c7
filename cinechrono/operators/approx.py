"""Approximate figures that stay cheap at any scale: distinct counts by
HyperLogLog++ sketches and quantiles by Greenwald-Khanna summaries, both merged
per partition before the shuffle, so one heavy key costs one small sketch per
partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinechrono.operators.chronology import valid_ratings

QUANTILE_ACCURACY = 10_000  # relative rank error about 1 / accuracy


def distinct_users_per_year(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return ratings.groupBy(F.year("timestamp").alias("year")).agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("n_users")
    )


def movie_rating_quartiles(ratings: DataFrame) -> DataFrame:
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per_movie = valid_ratings(ratings).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), q.alias("q")
    )
    return per_movie.select(
        "movieId",
        "n_ratings",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


def value_quantiles(values: DataFrame, column: str, probabilities: Sequence[float]) -> DataFrame:
    """One row per probability with the approximate quantile of ``column``."""
    ps = [float(p) for p in probabilities]
    q = values.agg(F.percentile_approx(column, ps, QUANTILE_ACCURACY).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("v"))
    return q.select(F.explode(pairs).alias("x")).select(
        F.col("x.p").alias("p"), F.col("x.v").cast("bigint").alias(column)
    )


def frequent_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words with their counts.  Counts are combined per
    partition before the shuffle (like merging frequency sketches), and only
    the top k per partition reach the final sort; the estimates are exact."""
    return counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k).select("word", "n")
