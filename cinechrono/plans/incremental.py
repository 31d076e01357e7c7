"""Incremental upkeep of the written training table as new rating and tag
files arrive.

A training row depends only on its movie's history of word-bearing rated tag
events.  So when a batch arrives:

1. the (user, movie) pairs it touches are enriched again from all their rows
   (their watch time and rating may change) and replace their old enriched
   rows;
2. word counts and the vocabulary are recomputed on the merged events;
3. if the vocabulary is unchanged, only movies touched by the batch are
   rebuilt; otherwise every movie is;
4. the rebuilt movies' rows replace theirs in the table (merge by movie, so a
   row that moved or vanished is never duplicated), written as a new version;
5. the batch name is recorded in a ledger, so a restart skips it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cinechrono.config import FeatureConfig
from cinechrono.operators.enrichment import enrich_tags
from cinechrono.operators.relevance import genome_relevance
from cinechrono.operators.words import count_words, vocabulary, vocabulary_list
from cinechrono.plans.features import FeatureBuild
from cinechrono.session import RunStore
from cinechrono.sources.tables import MovieTables

PAIR = ["userId", "movieId"]
COLUMNS = ["movieId", "userId", "watch_time", "ordinal", "prev_userId", "prev_avg_rating", "high_rating"]


class IncrementalTrainingTable:
    """The training table kept up to date batch by batch under ``store``.

    Everything it needs to resume lives in the store: the raw batches received,
    the versioned enriched events, vocabulary and table, and the ledger of
    processed batches.  A new object on the same store continues where the
    last one stopped.
    """

    def __init__(self, spark: SparkSession, tables: MovieTables, config: FeatureConfig, store: RunStore):
        self.spark = spark
        self.static = tables
        self.config = config
        self.store = store
        self.ledger_path = store.path("inc/ledger")
        try:
            ledger = spark.read.parquet(self.ledger_path)
            self.version = int(ledger.agg(F.coalesce(F.max("version"), F.lit(0))).collect()[0][0])
        except AnalysisException:
            spark.createDataFrame([], "batch string, version int").write.mode("overwrite").parquet(self.ledger_path)
            self.version = 0
        self.relevance = store.write(genome_relevance(tables.genome_scores, tables.genome_tags), "inc/relevance")

    # ------------------------------------------------------------- state

    def processed(self) -> set[str]:
        return {r["batch"] for r in self.spark.read.parquet(self.ledger_path).select("batch").collect()}

    def _record(self, batch: str) -> None:
        row = self.spark.createDataFrame([(batch, self.version)], "batch string, version int")
        row.write.mode("append").parquet(self.ledger_path)

    def _received(self, name: str, batch: str, rows: DataFrame) -> DataFrame:
        """Keep the batch's raw rows; return every row received so far."""
        path = self.store.path(f"inc/input/{name}")
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")
        return self.spark.read.parquet(path).drop("batch")

    def table(self) -> DataFrame:
        return self.store.read(f"inc/table/v{self.version}")

    # ------------------------------------------------------------- steps

    def _rows_for(self, enriched: DataFrame, vocab: DataFrame, movies: DataFrame | None) -> DataFrame:
        """Training rows of the given movies (all movies when None)."""
        subset = enriched if movies is None else enriched.join(movies, "movieId", "left_semi")
        build = FeatureBuild(self.spark, self.static, self.config, self.store)
        build.__dict__["enriched"] = subset
        build.__dict__["vocabulary"] = vocab
        build.__dict__["vocabulary_words"] = vocabulary_list(vocab, self.config.max_literal_catalogue)
        build.__dict__["tag_words"] = self.store.write(_tag_words(build), f"inc/tag_words/v{self.version + 1}")
        return build.training_rows().select(*COLUMNS)

    def apply(self, batch: str, ratings: DataFrame, tags: DataFrame) -> DataFrame:
        """Fold a batch of new rating and tag rows into the table."""
        if batch in self.processed():
            return self.table()
        first = self.version == 0
        all_ratings = self._received("ratings", batch, ratings)
        all_tags = self._received("tags", batch, tags)
        movies_cat = self.static.movies
        if first:
            enriched = enrich_tags(all_tags, all_ratings, movies_cat, self.relevance, self.config)
            affected = None
        else:
            touched = ratings.select(*PAIR).unionByName(tags.select(*PAIR)).distinct()
            again = enrich_tags(
                all_tags.join(touched, PAIR, "left_semi"),
                all_ratings.join(touched, PAIR, "left_semi"),
                movies_cat,
                self.relevance,
                self.config,
            )
            kept = self.store.read(f"inc/enriched/v{self.version}").join(touched, PAIR, "left_anti")
            enriched = kept.unionByName(again)
            affected = touched.select("movieId").distinct()
        enriched = self.store.write(enriched, f"inc/enriched/v{self.version + 1}")
        build = FeatureBuild(self.spark, self.static, self.config, self.store)
        tokens = enriched.withColumn("tokens", build.rules.tokens(F.col("tag")))
        vocab = self.store.write(
            vocabulary(count_words(tokens), self.config.min_word_freq), f"inc/vocabulary/v{self.version + 1}"
        )
        if not first:
            before = self.store.read(f"inc/vocabulary/v{self.version}").select("word")
            changed = before.exceptAll(vocab.select("word")).unionByName(vocab.select("word").exceptAll(before))
            if changed.limit(1).count() > 0:
                affected = None
        rebuilt = self._rows_for(enriched, vocab, affected)
        if first or affected is None:
            table = rebuilt
        else:
            table = self.table().join(affected, "movieId", "left_anti").unionByName(rebuilt)
        self.store.write(table, f"inc/table/v{self.version + 1}")
        self.version += 1
        self._record(batch)
        return self.table()


def _tag_words(build: FeatureBuild) -> DataFrame:
    from cinechrono.operators.words import keep_vocabulary

    tokens = build.enriched.withColumn("tokens", build.rules.tokens(F.col("tag")))
    return keep_vocabulary(tokens, "tokens", build.vocabulary, build.vocabulary_words)


def median_rating_seconds(ratings: DataFrame) -> int:
    """The approximate median rating time, in seconds since 1970."""
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("timestamp"))
    return int(ratings.agg(F.percentile_approx(seconds, 0.5, 10_000)).collect()[0][0])


def split_at(df: DataFrame, cut_seconds: int) -> tuple[DataFrame, DataFrame]:
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("timestamp"))
    return df.filter(seconds < F.lit(cut_seconds)), df.filter(seconds >= F.lit(cut_seconds))
