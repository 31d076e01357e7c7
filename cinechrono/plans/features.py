"""The chronological feature build: rated tag events to a labelled training table.

Stages, each written to the run's folder and read back so later stages start
from a short lineage (a lost executor recomputes from the last written table):

1. ``relevance``   genome scores at or above their movie's mean, with tag text;
2. ``enriched``    rated tag events with relevance, rating, catalogue entry and
                   watch time (shared by the text, user and movie branches);
3. ``vocabulary``  cleaned words counted over enriched events and pruned;
4. ``tag_words``   enriched events with their surviving vocabulary words;
5. ``user_events``  distinct user events numbered in watch order;
6. ``user_profile_arrays`` (one row per user event, an element per feature), the
   long ``user_profile`` derived from it, and ``movie_profile_arrays`` or the named
   ``movie_profile``: running figures per user and movie;
7. ``training``    each movie view joined to the previous viewer's profile,
                   partitioned by the vocabulary threshold.

Only names come to the driver: the vocabulary and the genres, which fix the
features.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinechrono.config import FeatureConfig
from cinechrono.operators import profiles as P
from cinechrono.operators.chronology import high_rating
from cinechrono.operators.enrichment import enrich_tags
from cinechrono.operators.relevance import genome_relevance
from cinechrono.operators.words import (
    TextRules,
    count_words,
    feature_words,
    keep_vocabulary,
    vocabulary,
    vocabulary_list,
)
from cinechrono.session import RunStore
from cinechrono.sources.tables import MovieTables

TRAINING = [
    "movieId",
    "userId",
    "watch_time",
    "ordinal",
    "prev_userId",
    "prev_watch_time",
    "prev_avg_rating",
    "prev_user_tags",
    "prev_user_genres",
    "word_relevance",
    "genre_flags",
    "high_rating",
]


class FeatureBuild:
    """Lazily built, written stages of the feature tables for one threshold."""

    def __init__(
        self,
        spark: SparkSession,
        tables: MovieTables,
        config: FeatureConfig = FeatureConfig(),
        store: RunStore | None = None,
    ):
        self.spark = spark
        self.tables = tables
        self.config = config
        self.store = store or RunStore(spark)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, config: FeatureConfig = FeatureConfig()) -> "FeatureBuild":
        return cls(spark, MovieTables.load(spark, folder), config)

    def for_threshold(self, min_word_freq: int) -> "FeatureBuild":
        """Same inputs and written shared stages, another vocabulary threshold."""
        other = FeatureBuild(self.spark, self.tables, self.config.with_threshold(min_word_freq), self.store)
        for shared in ("rules", "relevance", "enriched", "word_counts"):
            if shared in self.__dict__:
                other.__dict__[shared] = self.__dict__[shared]
        return other

    def _name(self, stage: str) -> str:
        return f"{stage}/min_word_freq={self.config.min_word_freq}"

    # ----------------------------------------------------------- shared stages

    @cached_property
    def rules(self) -> TextRules:
        return TextRules.load(self.tables.lemmas, self.tables.stop_words)

    @cached_property
    def relevance(self) -> DataFrame:
        rel = genome_relevance(self.tables.genome_scores, self.tables.genome_tags)
        return self.store.write(rel, "relevance")

    @cached_property
    def enriched(self) -> DataFrame:
        t = self.tables
        df = enrich_tags(t.tags, t.ratings, t.movies, self.relevance, self.config)
        return self.store.write(df, "enriched")

    @cached_property
    def enriched_tokens(self) -> DataFrame:
        return self.enriched.withColumn("tokens", self.rules.tokens(F.col("tag")))

    @cached_property
    def word_counts(self) -> DataFrame:
        return self.store.write(count_words(self.enriched_tokens), "word_counts")

    # ---------------------------------------------------- threshold stages

    @cached_property
    def vocabulary(self) -> DataFrame:
        vocab = vocabulary(self.word_counts, self.config.min_word_freq)
        return self.store.write(vocab, self._name("vocabulary"))

    @cached_property
    def vocabulary_words(self) -> list[str] | None:
        """Vocabulary by descending count then word, if small enough to inline."""
        return vocabulary_list(self.vocabulary, self.config.max_literal_catalogue)

    def feature_words(self) -> list[str]:
        """Names of the word features, whatever their number."""
        if self.vocabulary_words is not None:
            return self.vocabulary_words
        return self._all_words

    @cached_property
    def _all_words(self) -> list[str]:
        return feature_words(self.vocabulary)

    @cached_property
    def tag_words(self) -> DataFrame:
        kept = keep_vocabulary(self.enriched_tokens, "tokens", self.vocabulary, self.vocabulary_words)
        return self.store.write(kept, self._name("tag_words"))

    @cached_property
    def _genre_catalogue(self) -> list[tuple[str, bool]]:
        """Each genre of the events' movies, sorted, and whether a titled event
        has it; one collect of these names serves both genre lists below."""
        per_genre = (
            self.tag_words.select(F.explode("genres_list").alias("genre"), F.col("title").isNotNull().alias("titled"))
            .groupBy("genre")
            .agg(F.max("titled").alias("titled"))
            .orderBy("genre")
        )
        return [(r["genre"], bool(r["titled"])) for r in per_genre.collect() if r["genre"] is not None]

    @cached_property
    def profile_genres(self) -> list[str]:
        """Genres of titled events: the genre features of user profiles."""
        return [g for g, titled in self._genre_catalogue if titled]

    @cached_property
    def catalogue_genres(self) -> list[str]:
        """Genres of all event movies with a list: the movie genre flags."""
        return [g for g, _ in self._genre_catalogue]

    @cached_property
    def user_events(self) -> DataFrame:
        """Distinct user events numbered in watch order, with their words and genres."""
        return self.store.write(P.numbered_user_events(self.tag_words, self.config), self._name("user_events"))

    @cached_property
    def user_profile_arrays(self) -> DataFrame:
        """The user profile, one row per user event with an element per feature."""
        arrays = P.user_profile_arrays(self.user_events, self.feature_words(), self.profile_genres, self.config)
        return self.store.write(arrays, self._name("user_profile_arrays"))

    def profile_rows(self) -> DataFrame:
        return P.profile_rows(self.user_profile_arrays, self.feature_words(), self.profile_genres)

    @cached_property
    def user_profile(self) -> DataFrame:
        """The long user profile table, one row per user event and feature."""
        return self.store.write(self.profile_rows(), self._name("user_profile"))

    def with_user_maps(self, df: DataFrame, tags: str, genres: str) -> DataFrame:
        """``avg_rating`` of the profile arrays as two maps feature -> average."""
        by_word, by_genre = P.feature_maps("avg_rating", self.feature_words(), self.profile_genres)
        return df.withColumns({tags: by_word, genres: by_genre}).drop("avg_rating")

    @cached_property
    def user_profile_maps(self) -> DataFrame:
        """One row per user event with ``tags`` and ``genres`` maps feature -> avg_rating."""
        return self.with_user_maps(self.user_profile_arrays.drop("n"), "tags", "genres")

    @cached_property
    def movie_cumulative(self) -> DataFrame:
        return P.movie_cumulative(self.tag_words, self.config)

    @cached_property
    def movie_maps(self) -> DataFrame:
        return P.movie_catalogue_maps(self.tag_words, self.feature_words(), self.catalogue_genres)

    def _movie_rows(self) -> DataFrame:
        """The movie profile with arrays in place of maps: an element per word of the
        vocabulary, and per genre of the catalogue."""
        arrays = {c: F.map_values(c) for c in ("word_relevance", "genre_flags")}
        return P.movie_profile(self.movie_cumulative, self.movie_maps.withColumns(arrays))

    @cached_property
    def movie_profile_arrays(self) -> DataFrame:
        return self.store.write(self._movie_rows(), self._name("movie_profile_arrays"))

    def with_movie_maps(self, df: DataFrame) -> DataFrame:
        """The movie profile's arrays as maps word -> relevance and genre -> flag."""
        by_word, _ = P.feature_maps("word_relevance", self.feature_words(), [])
        by_genre, _ = P.feature_maps("genre_flags", self.catalogue_genres, [])
        return df.withColumns({"word_relevance": by_word, "genre_flags": by_genre})

    @cached_property
    def movie_profile(self) -> DataFrame:
        return self.store.write(self.with_movie_maps(self._movie_rows()), self._name("movie_profile"))

    @property
    def profile_maps(self) -> DataFrame:
        return self.user_profile_maps

    def _training_arrays(self) -> DataFrame:
        """The training table before its features are named: numbers alone are joined."""
        views = self.movie_profile_arrays.filter(F.col("ordinal") >= 2)
        prev = self.user_profile_arrays.select(
            "movieId",
            F.col("userId").alias("prev_userId"),
            F.col("watch_time").alias("prev_watch_time"),
            F.col("rating").alias("prev_rating"),
            "avg_rating",
        )
        joined = views.join(prev, ["movieId", "prev_userId", "prev_watch_time", "prev_rating"], "inner")
        return joined.select(
            "movieId",
            "userId",
            "watch_time",
            "ordinal",
            "prev_userId",
            "prev_watch_time",
            "prev_avg_rating",
            "avg_rating",
            "word_relevance",
            "genre_flags",
            high_rating(F.col("rating"), self.config.min_high_rating).alias("high_rating"),
        )

    def _named_training(self, arrays: DataFrame) -> DataFrame:
        named = self.with_movie_maps(self.with_user_maps(arrays, "prev_user_tags", "prev_user_genres"))
        return named.select(*TRAINING)

    def training_rows(self) -> DataFrame:
        """Movie views from the second on, with the previous viewer's profile at
        this movie (the exact earlier event), movie state and the label."""
        return self._named_training(self._training_arrays())

    @cached_property
    def training(self) -> DataFrame:
        """The training table, written as this threshold's partition only.  Its features
        are stored as arrays and named when they are read."""
        rows = self._training_arrays().withColumn(
            "min_word_freq", F.lit(self.config.min_word_freq).cast("bigint")
        )
        self.store.write(rows, "training", partition_by=["min_word_freq"], dynamic=True)
        self._training_schema = rows.schema
        return self.read_training()

    def read_training(self) -> DataFrame:
        """This threshold's partition of the written training table (the filter
        on the partition column prunes every other threshold's folder)."""
        schema = getattr(self, "_training_schema", None)
        if schema is None:
            schema = self._training_arrays().withColumn("min_word_freq", F.lit(0).cast("bigint")).schema
        path = self.store.path("training")
        table = self.spark.read.schema(schema).parquet(path)
        return self._named_training(table.filter(F.col("min_word_freq") == F.lit(self.config.min_word_freq)))

    @cached_property
    def model_matrix(self) -> DataFrame:
        matrix = self.training.select(
            "prev_avg_rating", "prev_user_tags", "prev_user_genres", "word_relevance", "genre_flags", "high_rating"
        )
        return self.store.write(matrix, self._name("model_matrix"))

    def current_viewer_rows(self) -> DataFrame:
        """Movie views from the second on, with the viewer's *own* profile just
        before this view (null maps on the viewer's first event)."""
        events = self.user_profile_arrays
        # the profile before an event is the one at the user's event of the ordinal below
        own = events.select("userId", "movieId", "watch_time", "rating", (F.col("ordinal") - 1).alias("before"))
        before = events.select("userId", F.col("ordinal").alias("before"), "avg_rating")
        views = self.movie_profile_arrays.filter(F.col("ordinal") >= 2)
        joined = views.join(own, P.EVENT, "left").join(before, ["userId", "before"], "left")
        return self.with_movie_maps(self.with_user_maps(joined, "user_tags", "user_genres")).select(
            "movieId",
            "userId",
            "watch_time",
            "prev_avg_rating",
            "user_tags",
            "user_genres",
            "word_relevance",
            "genre_flags",
            high_rating(F.col("rating"), self.config.min_high_rating).alias("high_rating"),
        )
