"""Input tables with pinned schemas.

Ids are 64-bit integers; times are wall-clock ``TIMESTAMP_NTZ`` values.  Reading
with an explicit schema skips inference and keeps types stable whatever the
files hold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp TIMESTAMP_NTZ",
    "tags": "userId BIGINT, movieId BIGINT, tag STRING, timestamp TIMESTAMP_NTZ",
    "movies": "movieId BIGINT, title STRING, genres STRING",
    "genome_scores": "movieId BIGINT, tagId BIGINT, relevance DOUBLE",
    "genome_tags": "tagId BIGINT, tag STRING",
    "lemmas": "word STRING, lemma STRING",
    "stop_words": "word STRING",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's pinned schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class MovieTables:
    """The seven inputs of the feature jobs."""

    ratings: DataFrame
    tags: DataFrame
    movies: DataFrame
    genome_scores: DataFrame
    genome_tags: DataFrame
    lemmas: DataFrame
    stop_words: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MovieTables":
        return cls(**{name: read_table(spark, folder, name) for name in SCHEMAS})
