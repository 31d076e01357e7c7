"""Runnable jobs: each takes a Spark session and the folder holding the input
tables, and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  They load the
tables with pinned schemas, build what they need lazily, write the stages their
results depend on under the session's checkpoint folder, and return the final
DataFrame without collecting it.  Results that later jobs use are published under
a lasting name (``session.Published``); running a job again replaces its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinechrono.config import FeatureConfig
from cinechrono.operators import chronology as C
from cinechrono.operators import enrichment as E
from cinechrono.operators import profiles as P
from cinechrono.operators import relevance as R
from cinechrono.operators import words as W
from cinechrono.operators.scan import global_numbering
from cinechrono.operators.screening import screen_features
from cinechrono.plans.features import FeatureBuild
from cinechrono.session import Published, RunStore
from cinechrono.sources.tables import MovieTables, read_table

DEFAULT_THRESHOLDS = (200, 500, 800, 2000)
USER_PROFILE = ["userId", "movieId", "ordinal", "kind", "feature", "n", "avg_rating"]
MOVIE_PROFILE = ["movieId", "userId", "ordinal", "watch_time", "rating", "avg_rating_cum", "word_relevance", "genre_flags"]
MODEL_MATRIX = ["prev_avg_rating", "prev_user_tags", "prev_user_genres", "word_relevance", "genre_flags", "high_rating"]


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def _build(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> FeatureBuild:
    return FeatureBuild.from_folder(spark, folder, FeatureConfig(min_word_freq=min_word_freq))


# ------------------------------------------------------------- chronology


def rating_chronology(spark: SparkSession, folder: str) -> DataFrame:
    """Per rating: previous time, gap, the user's first/last time, count and year;
    written as one table."""
    return Published(spark, folder).publish(C.rating_chronology(_ratings(spark, folder)), "rating_chronology")


def rating_lag(spark: SparkSession, folder: str) -> DataFrame:
    return C.rating_lag(_ratings(spark, folder))


def rating_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return C.rating_gaps(_ratings(spark, folder))


def rating_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Per user, sessions of ratings no more than ``gap_seconds`` apart."""
    return C.rating_sessions(_ratings(spark, folder), gap_seconds)


def first_ratings(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return C.first_ratings(_ratings(spark, folder), n)


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    return C.user_activity(_ratings(spark, folder))


def user_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return C.user_activity_span(_ratings(spark, folder))


def yearly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return C.yearly_ratings(_ratings(spark, folder))


def rating_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether newer users rate more strictly, or users grow stricter."""
    from cinechrono.sources.ingest import validate_ratings

    return C.rating_cohorts(validate_ratings(_ratings(spark, folder), read_table(spark, folder, "movies")).clean)


def distinct_years(spark: SparkSession, folder: str) -> DataFrame:
    return C.distinct_years(_ratings(spark, folder))


def yearly_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return C.yearly_histogram(_ratings(spark, folder))


def yearly_peak(spark: SparkSession, folder: str) -> DataFrame:
    return C.yearly_peak(_ratings(spark, folder))


def yearly_running(spark: SparkSession, folder: str) -> DataFrame:
    return C.yearly_running(_ratings(spark, folder))


def movie_history_all(spark: SparkSession, folder: str) -> DataFrame:
    return C.movie_history_all(_ratings(spark, folder))


def high_rating_label(spark: SparkSession, folder: str, min_high_rating: float = 4.0) -> DataFrame:
    return C.high_rating_label(_ratings(spark, folder), min_high_rating)


# ------------------------------------------------------------- genome relevance


def genome_relevance(spark: SparkSession, folder: str) -> DataFrame:
    t = MovieTables.load(spark, folder)
    return Published(spark, folder).publish(R.genome_relevance(t.genome_scores, t.genome_tags), "genome_relevance")


def movie_mean_relevance(spark: SparkSession, folder: str) -> DataFrame:
    return R.movie_mean_relevance(read_table(spark, folder, "genome_scores"))


def genome_tags_left(spark: SparkSession, folder: str) -> DataFrame:
    t = MovieTables.load(spark, folder)
    return R.genome_tags_left(t.genome_tags, t.genome_scores)


def tag_relevance_join(spark: SparkSession, folder: str) -> DataFrame:
    t = MovieTables.load(spark, folder)
    return R.tag_relevance_join(t.tags, R.genome_relevance(t.genome_scores, t.genome_tags))


def word_relevance_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Share of a movie's tag events so far that have a word, at each use of the word."""
    return R.word_relevance_over_time(read_table(spark, folder, "tags"), _rules(spark, folder))


def relevance_fill(spark: SparkSession, folder: str, fill: float = 0.01) -> DataFrame:
    joined = tag_relevance_join(spark, folder)
    return R.relevance_fill(joined, fill)


# ------------------------------------------------------------- rated tag events


def tag_rating_join(spark: SparkSession, folder: str) -> DataFrame:
    t = MovieTables.load(spark, folder)
    return E.tag_rating_join(t.tags, t.ratings)


def tag_movie_join(spark: SparkSession, folder: str) -> DataFrame:
    t = MovieTables.load(spark, folder)
    return E.tag_movie_join(t.tags, t.ratings, t.movies)


def watch_time(spark: SparkSession, folder: str) -> DataFrame:
    t = MovieTables.load(spark, folder)
    return E.watch_time(t.tags, t.ratings)


def tags_ordered(spark: SparkSession, folder: str) -> DataFrame:
    t = MovieTables.load(spark, folder)
    return E.tags_ordered(t.tags, t.ratings)


def tag_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Rated tag events with relevance, rating, catalogue entry and watch time,
    persisted for the text, user and movie branches."""
    return _build(spark, folder).enriched


def movie_catalogue_lookup(
    spark: SparkSession, folder: str, movie_ids: Sequence[int] = (1, 2, 3, 5, 8, 13, 21, 34, 55, 89)
) -> DataFrame:
    """Title, genres, number and mean of valid ratings for the given movies."""
    t = MovieTables.load(spark, folder)
    wanted = t.movies.filter(F.col("movieId").isin(list(movie_ids)))
    stats = (
        C.valid_ratings(t.ratings.filter(F.col("movieId").isin(list(movie_ids))))
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )
    return wanted.join(stats, "movieId", "left").select(
        "movieId", "title", "genres", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"), "mean_rating"
    )


# ------------------------------------------------------------- text


def _rules(spark: SparkSession, folder: str) -> W.TextRules:
    return W.TextRules.load(read_table(spark, folder, "lemmas"), read_table(spark, folder, "stop_words"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return W.clean_text(read_table(spark, folder, "tags"), _rules(spark, folder))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return W.tokenize(read_table(spark, folder, "tags"))


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    return W.lemmatize(read_table(spark, folder, "tags"), _rules(spark, folder))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return W.remove_stop_words(read_table(spark, folder, "tags"), _rules(spark, folder))


def split_genres(spark: SparkSession, folder: str) -> DataFrame:
    return W.split_genres(read_table(spark, folder, "movies"))


def _rated_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over rated tag events, from the tag/rating join alone (the
    full enrichment adds columns, not rows)."""
    rows = E.rated_tag_rows(read_table(spark, folder, "tags"), _ratings(spark, folder))
    return W.count_words(rows.select(_rules(spark, folder).tokens(F.col("tag")).alias("tokens")))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _rated_word_counts(spark, folder).select("word", "n", "length")


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return W.top_words(_rated_word_counts(spark, folder), k)


def vocabulary(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    return _build(spark, folder, min_word_freq).vocabulary


def genome_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return W.genome_vocabulary(read_table(spark, folder, "genome_tags"), _rules(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    b = _build(spark, folder)
    return W.threshold_sweep(b.enriched_tokens, b.word_counts, thresholds)


def tag_words(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    """Enriched events with their surviving vocabulary words (vocabulary and
    events are both written)."""
    return _tag_words(_build(spark, folder, min_word_freq))


def _tag_words(b: FeatureBuild) -> DataFrame:
    return b.tag_words.select("userId", "movieId", "tag_time", "watch_time", "rating", "relevance", "words", "num_words")


def user_history(
    spark: SparkSession, folder: str, user_id: int | None = None, min_word_freq: int = 2000
) -> DataFrame:
    """One user's surviving tag events in watch order, to inspect a user before
    and after processing.  Without a user id, the user with the most surviving
    events is shown."""
    words = _build(spark, folder, min_word_freq).tag_words
    if user_id is None:
        top = words.groupBy("userId").count().orderBy(F.desc("count"), "userId").limit(1).collect()
        user_id = top[0]["userId"] if top else -1
    rows = words.filter(F.col("userId") == F.lit(user_id))
    order = [F.col("watch_time"), F.col("movieId").cast("string"), F.col("tag_time"), F.array_join("words", " ")]
    # a busy user's history is split over ranges of the order, not sorted by one task
    return global_numbering(rows, order, "position").select(
        "position",
        "movieId",
        "watch_time",
        "tag_time",
        "rating",
        "words",
    )


# ------------------------------------------------------------- views and profiles


def distinct_views(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    return P.movie_views(_build(spark, folder, min_word_freq).tag_words)


def user_ordinal(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    return P.user_ordinal(_build(spark, folder, min_word_freq).tag_words)


def user_tag_pivot(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    b = _build(spark, folder, min_word_freq)
    return P.user_tag_pivot(b.tag_words, b.feature_words())


def user_genre_pivot(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    b = _build(spark, folder, min_word_freq)
    return P.user_genre_pivot(b.tag_words, b.profile_genres)


def relevance_pivot_filled(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    b = _build(spark, folder, min_word_freq)
    return P.relevance_pivot_filled(b.tag_words, b.feature_words())


def user_tag_cumulative(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    b = _build(spark, folder, min_word_freq)
    return P.user_tag_cumulative(b.tag_words, b.feature_words(), b.config)


def user_tag_cumulative_sparse(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    """Running word sums only where a view uses the word; any vocabulary size."""
    b = _build(spark, folder, min_word_freq)
    return P.user_tag_cumulative_sparse(b.tag_words, b.config)


def user_genre_cumulative(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    b = _build(spark, folder, min_word_freq)
    return P.user_genre_cumulative(b.tag_words, b.profile_genres, b.config)


def movie_cumulative(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    return _build(spark, folder, min_word_freq).movie_cumulative.select(
        "movieId", "userId", "watch_time", "rating", "ordinal", "cum_rating", "avg_rating_cum"
    )


def movie_prev_view(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    cum = _build(spark, folder, min_word_freq).movie_cumulative
    return cum.filter(F.col("ordinal") >= 2).select(
        "movieId",
        "userId",
        "watch_time",
        "rating",
        "ordinal",
        "avg_rating_cum",
        "prev_userId",
        "prev_watch_time",
        "prev_avg_rating",
    )


def movie_tag_relevance(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    b = _build(spark, folder, min_word_freq)
    return P.movie_tag_relevance(b.tag_words, b.feature_words())


def movie_genres(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    b = _build(spark, folder, min_word_freq)
    return P.movie_genres(b.tag_words, b.catalogue_genres)


def user_profile(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    """Running count and mean rating per vocabulary word and genre for each
    user's events (written)."""
    return _build(spark, folder, min_word_freq).user_profile.select(*USER_PROFILE)


def movie_profile(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    """Running mean rating per movie view with the movie's relevance per word and
    genre flags (written)."""
    return _build(spark, folder, min_word_freq).movie_profile.select(*MOVIE_PROFILE)


def movie_profile_by_threshold(
    spark: SparkSession, folder: str, thresholds: Sequence[int] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Movie profiles for several vocabulary thresholds, each written apart; the
    tag events are enriched and their words counted once for all."""
    base = _build(spark, folder)
    base.word_counts
    parts = []
    for t in sorted({int(x) for x in thresholds}):
        profile = base.for_threshold(t).movie_profile
        parts.append(
            profile.select(
                F.lit(t).cast("bigint").alias("min_word_freq"),
                "movieId", "userId", "ordinal", "watch_time", "rating", "avg_rating_cum", "word_relevance", "genre_flags",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def training_table(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    """The labelled table: movie state plus the previous viewer's profile
    (published for this threshold)."""
    return _published_training(_build(spark, folder, min_word_freq), Published(spark, folder))


def _published_training(b: FeatureBuild, home: Published) -> DataFrame:
    """Write the training table under its lasting name and drop the stages it was built from."""
    table = home.publish(b.training_rows(), f"training_table/min_word_freq={b.config.min_word_freq}")
    b.store.remove()
    return table


def training_table_from_csv(
    spark: SparkSession, csv_folder: str, folder: str, min_word_freq: int = 2000, min_high_rating: float = 4.0
) -> DataFrame:
    """The training table of raw CSV exports: ``<csv_folder>/<table>.csv`` holds the
    file or files of ratings, tags, movies, genome_scores and genome_tags; lemmas and
    stop words come from ``folder``."""
    from cinechrono.sources.files import read_table_csv

    store = RunStore(spark)
    names = ("ratings", "tags", "movies", "genome_scores", "genome_tags")
    # Parsed once; all stages then read columns.
    tables = {name: store.write(read_table_csv(spark, f"{csv_folder}/{name}.csv", name), f"csv/{name}") for name in names}
    rules = {name: read_table(spark, folder, name) for name in ("lemmas", "stop_words")}
    config = FeatureConfig(min_word_freq=min_word_freq, min_high_rating=min_high_rating)
    return _published_training(FeatureBuild(spark, MovieTables(**tables, **rules), config, store), Published(spark, csv_folder))


def model_matrix(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    return _build(spark, folder, min_word_freq).model_matrix


def current_viewer_training_table(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    return _build(spark, folder, min_word_freq).current_viewer_rows()


def feature_catalogue(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    """Feature names per family carried by the training table."""
    return _catalogue(_build(spark, folder, min_word_freq))


def _catalogue(b: FeatureBuild) -> DataFrame:
    words = b.tag_words
    vocab = b.vocabulary.select(F.col("word").alias("feature"))
    genres = P.catalogue_genres(words).select(F.col("genre").alias("feature"))
    # User profiles only know the genres of movies with a title.
    titled = P.catalogue_genres(words.where("title is not null")).select(F.col("genre").alias("feature"))
    families = (
        vocab.withColumn("family", F.lit("user_tag_avg"))
        .unionByName(vocab.withColumn("family", F.lit("movie_relevance")))
        .unionByName(titled.withColumn("family", F.lit("user_genre_avg")))
        .unionByName(genres.withColumn("family", F.lit("movie_genre")))
    )
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("n_in_family"))
    listed = families.join(sizes, "family")
    movie = b.spark.range(1).select(
        F.lit("movie").alias("family"), F.lit("prev_avg_rating").alias("feature"), F.lit(1).cast("bigint").alias("n_in_family")
    )
    return listed.select("family", "feature", "n_in_family").unionByName(movie)


def feature_screening(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    """Presence, entropy and label correlation of every training feature, to find
    those that only add noise."""
    b = _build(spark, folder, min_word_freq)
    return screen_features(b.training, _catalogue(b))


# ------------------------------------------------------------- files and ingest


def parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched tag events written twice in overwrite mode and read back."""
    from cinechrono.sources import files

    store = RunStore(spark)
    rows = _build(spark, folder).enriched.select(
        "userId", "movieId", "tag", "tag_time", "rating", "relevance", "genres_list", "watch_time"
    )
    path = store.path("roundtrip")
    files.write_parquet(rows, path)
    files.write_parquet(rows, path)
    return spark.read.parquet(path)


def training_tables_by_threshold(
    spark: SparkSession, folder: str, thresholds: Sequence[int] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Training tables for several vocabulary thresholds, one partition each;
    every figure is read back from its partition alone."""
    base = _build(spark, folder)
    base.word_counts  # written once, with the enrichment below it, for all thresholds
    summaries = []
    for t in sorted(set(int(x) for x in thresholds)):
        b = base.for_threshold(t)
        b.training
        part = b.read_training()
        n_features = b.vocabulary.agg(F.count(F.lit(1)).alias("n_features"))
        figures = part.groupBy(F.lit(t).cast("bigint").alias("min_word_freq")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum("high_rating").alias("n_positive")
        )
        summaries.append(
            figures.join(n_features.withColumn("min_word_freq", F.lit(t).cast("bigint")), "min_word_freq", "right")
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out.select(
        "min_word_freq",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_features").cast("bigint"),
        F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive"),
    )


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    from cinechrono.operators.shape import tables_shape

    names = ("ratings", "tags", "movies", "genome_scores", "genome_tags")
    return tables_shape({n: read_table(spark, folder, n) for n in names})


def ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, de-duplicated ratings (bad rows written to a quarantine table)."""
    from cinechrono.sources.ingest import validate_ratings

    home = Published(spark, folder)
    result = validate_ratings(_ratings(spark, folder), read_table(spark, folder, "movies"))
    home.publish(result.quarantine, "ratings_quarantine")
    return home.publish(result.clean, "ratings_clean")


def ingest_tags(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated tags with unknown movies and bad times quarantined."""
    from cinechrono.sources.ingest import validate_tags

    home = Published(spark, folder)
    result = validate_tags(read_table(spark, folder, "tags"), read_table(spark, folder, "movies"))
    home.publish(result.quarantine, "tags_quarantine")
    return home.publish(result.clean, "tags_clean")


def ingest_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    from cinechrono.sources.ingest import movie_catalogue

    return Published(spark, folder).publish(movie_catalogue(read_table(spark, folder, "movies")), "catalogue")


def published_datasets(
    spark: SparkSession, folder: str, thresholds: Sequence[int] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Publish the tables that other projects work with, for each threshold, and list
    them with the number of rows that their readers find."""
    home = Published(spark, folder)
    rating_chronology(spark, folder)
    genome_relevance(spark, folder)
    names: list[tuple[str, int | None]] = [("rating_chronology", None), ("genome_relevance", None)]
    base = _build(spark, folder)
    base.word_counts  # written once, with the enrichment below it, for all thresholds
    for t in sorted({int(x) for x in thresholds}):
        b = base.for_threshold(t)
        training = home.publish(b.training_rows(), f"training_table/min_word_freq={t}")
        tables = {
            "tag_words": _tag_words(b),
            "user_profile": b.profile_rows().select(*USER_PROFILE),
            "movie_profile": b.with_movie_maps(b.movie_profile_arrays).select(*MOVIE_PROFILE),
            "model_matrix": training.select(*MODEL_MATRIX),
        }
        for name, table in tables.items():
            home.publish(table, f"{name}/min_word_freq={t}")
        names += [(name, t) for name in ("training_table", *tables)]
    base.store.remove()
    paths = [name if t is None else f"{name}/min_word_freq={t}" for name, t in names]
    rows = [(name, t, home.read(path).count()) for (name, t), path in zip(names, paths)]
    return spark.createDataFrame(rows, "name string, min_word_freq bigint, n_rows bigint")


# ------------------------------------------------------------- models


def _space(build: FeatureBuild):
    from cinechrono.plans.model import FeatureSpace

    return FeatureSpace(tuple(build.feature_words()), tuple(build.profile_genres), tuple(build.catalogue_genres))


def _model_rows(spark: SparkSession, folder: str, min_word_freq: int, seed: int):
    from cinechrono.plans.model import model_rows

    b = _build(spark, folder, min_word_freq)
    space = _space(b)
    return b, space, model_rows(b.training, space, seed)


def train_test_split(spark: SparkSession, folder: str, seed: int = 0, min_word_freq: int = 2000) -> DataFrame:
    from cinechrono.plans import model

    return model.train_test_split(_build(spark, folder, min_word_freq).training, seed)


def time_based_split(spark: SparkSession, folder: str, min_word_freq: int = 2000) -> DataFrame:
    from cinechrono.plans import model

    return model.time_based_split(_build(spark, folder, min_word_freq).training)


def cv_folds(spark: SparkSession, folder: str, seed: int = 0, min_word_freq: int = 2000) -> DataFrame:
    from cinechrono.plans import model

    return model.cv_folds(_build(spark, folder, min_word_freq).training, seed)


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, AUC, gini and log loss of the movie's running mean as a
    predictor of a high rating, on hard labels and on the score itself."""
    from cinechrono.plans import model

    return model.running_mean_metrics(C.movie_history_all(_ratings(spark, folder)))


def _fitted(home: Published, name: str, rows: DataFrame, inputs: Sequence[str], seed: int):
    """Fit boosted trees on the train part (early stop on a validation share of it) and
    publish them; null, and nothing published, if there is nothing to fit."""
    from cinechrono.plans import model

    train = rows.filter(F.col("split") == "train")
    if not model.has_rows(train.filter(~F.col("is_valid"))):
        return None
    fitted = model.fit(train, seed=seed)
    home.publish(home.spark.createDataFrame([(list(inputs),)], "inputs array<string>"), f"{name}_inputs")
    home.publish_model(fitted, name)
    return fitted


def _high_rating_model(spark: SparkSession, folder: str, min_word_freq: int, seed: int, refit: bool = False):
    """The feature build, model inputs, model rows, and the published model's name and
    model.  A model is read back if it was fitted with the same inputs, else fitted."""
    b, space, rows = _model_rows(spark, folder, min_word_freq, seed)
    home, name = Published(spark, folder), f"high_rating_model/min_word_freq={min_word_freq}/seed={seed}"
    known = None if refit or home.path(name) is None else home.read(f"{name}_inputs").first()["inputs"]
    if known == space.names():
        return b, space, rows, name, home.read_model(name)
    return b, space, rows, name, _fitted(home, name, rows, space.names(), seed)


def _published_test(home: Published, name: str, fitted, rows: DataFrame) -> DataFrame:
    """Predictions for the test part; their accuracy, AUC, gini and log loss, for hard
    labels and for probabilities, are published beside them.  Without a model all
    probabilities are one half."""
    from cinechrono.plans import model

    test = rows.filter(F.col("split") == "test")
    guess = {"probability": F.lit(0.5), "prediction": F.lit(1.0), "predicted": F.lit(1.0)}
    scored = model.score(fitted, test) if fitted else test.withColumns(guess)
    written = home.publish(
        scored.select(
            "movieId",
            "userId",
            F.col("high_rating").cast("int"),
            "probability",
            F.col("prediction").cast("int").alias("prediction"),
            "label",
            "predicted",
        ),
        f"{name}_test_predictions",
    )
    on_labels = written.select(F.lit("label").alias("kind"), "label", F.col("predicted").alias("score"), "predicted")
    on_probs = written.select(F.lit("probability").alias("kind"), "label", F.col("probability").alias("score"), "predicted")
    home.publish(model.binary_metrics(on_labels.unionByName(on_probs)), f"{name}_test_metrics")
    return written.select("movieId", "userId", "high_rating", "probability", "prediction")


def gbt_high_rating_model(spark: SparkSession, folder: str, seed: int = 0, min_word_freq: int = 2000) -> DataFrame:
    """Boosted trees fitted on the train part, published, and used to score the test
    part; the test metrics are published beside the predictions."""
    _, _, rows, name, fitted = _high_rating_model(spark, folder, min_word_freq, seed, refit=True)
    return _published_test(Published(spark, folder), name, fitted, rows)


def model_feature_importance(spark: SparkSession, folder: str, seed: int = 0, min_word_freq: int = 2000) -> DataFrame:
    """How much each feature contributes to the splits of the published high-rating model."""
    from cinechrono.plans.trees import saved_nodes, split_importance

    b, space, _, name, fitted = _high_rating_model(spark, folder, min_word_freq, seed)
    nodes = saved_nodes(spark, Published(spark, folder).path(name)) if fitted else None
    return split_importance(nodes, space.names(), _catalogue(b))


def recommend_next_movies(
    spark: SparkSession, folder: str, k: int = 10, seed: int = 0, min_word_freq: int = 2000
) -> DataFrame:
    """For every profiled user, the k unseen movies that the user most likely rates
    highly.  The model learns from the viewers' own profiles; it, its test metrics
    and the recommendations are published."""
    from cinechrono.plans import model
    from cinechrono.plans.recommend import SplitTrees, best_movies
    from cinechrono.plans.trees import saved_nodes

    b, home = _build(spark, folder, min_word_freq), Published(spark, folder)
    space, name = _space(b), f"next_movie_model/min_word_freq={min_word_freq}/seed={seed}"
    own = {"user_tags": "prev_user_tags", "user_genres": "prev_user_genres"}
    rows = b.store.write(model.model_rows(b.current_viewer_rows().withColumnsRenamed(own), space, seed), "next_movie_rows")
    fitted = _fitted(home, name, rows, space.names(), seed)
    _published_test(home, name, fitted, rows)
    nodes = saved_nodes(spark, home.path(name)).collect() if fitted else []

    last = F.max_by(F.struct(F.col("tags").alias("prev_user_tags"), F.col("genres").alias("prev_user_genres")), "ordinal")
    users = b.profile_maps.groupBy("userId").agg(last.alias("at")).select("userId", "at.*")
    state = F.struct(F.col("avg_rating_cum").alias("prev_avg_rating"), "word_relevance", "genre_flags")
    movies = b.movie_profile_arrays.groupBy("movieId").agg(F.max_by(state, "ordinal").alias("at")).select("movieId", "at.*")
    movies = b.with_movie_maps(movies)
    t = b.tables
    seen = t.ratings.select("userId", "movieId").union(t.tags.select("userId", "movieId"))
    found = best_movies(SplitTrees(nodes, space.of_user()), space.inputs(users, "userId"), space.inputs(movies, "movieId"), seen, k)
    named = found.join(t.movies.select("movieId", "title"), "movieId", "left")
    named = home.publish(named.select("userId", "rank", "movieId", "title", "probability"), f"next_movies/min_word_freq={min_word_freq}")
    b.store.remove()
    return named


def param_search(spark: SparkSession, folder: str, n_trials: int = 8, seed: int = 0, min_word_freq: int = 2000) -> DataFrame:
    """Seeded random search over tree depth, learning rate, number of trees and
    subsampling, ranked by accuracy on a validation share of the train part."""
    from cinechrono.plans import model

    _, _, rows = _model_rows(spark, folder, min_word_freq, seed)
    return model.search(spark, rows, n_trials, seed)


def cross_validated_accuracy(spark: SparkSession, folder: str, seed: int = 0, min_word_freq: int = 2000) -> DataFrame:
    """Mean and standard deviation of accuracy over 10 hashed folds of the train part."""
    from cinechrono.plans import model

    _, _, rows = _model_rows(spark, folder, min_word_freq, seed)
    return model.cross_validate(spark, rows)


def permutation_importance(spark: SparkSession, folder: str, seed: int = 0, min_word_freq: int = 2000) -> DataFrame:
    """Per named feature: test accuracy that the published model loses when the
    feature's values are shuffled among test rows."""
    from cinechrono.plans import model

    _, space, rows, _, fitted = _high_rating_model(spark, folder, min_word_freq, seed)
    test = rows.filter(F.col("split") == "test")
    schema = "feature string, base_accuracy double, shuffled_accuracy double, importance double"
    if fitted is None or not model.has_rows(test):
        return spark.createDataFrame([], schema)
    return model.permutation_importance(fitted, test, space.names(), seed)


def explain_rows(spark: SparkSession, folder: str, n_rows: int = 10, seed: int = 0, min_word_freq: int = 2000) -> DataFrame:
    """A few test rows with title, true label, the published model's probability and
    the row's named features (missing ones left out)."""
    from cinechrono.plans import model

    b, space, rows, _, fitted = _high_rating_model(spark, folder, min_word_freq, seed)
    test = rows.filter(F.col("split") == "test")
    schema = "movieId bigint, userId bigint, title string, high_rating int, probability double, features map<string,double>"
    if fitted is None or not model.has_rows(test):
        return spark.createDataFrame([], schema)
    chosen = test.orderBy(F.xxhash64(F.lit(seed), "movieId", "userId"), "movieId", "userId").limit(n_rows)
    scored = model.score(fitted, chosen)
    names = F.array(*[F.lit(n) for n in space.names()])
    named = F.map_from_arrays(names, F.transform("vals", lambda x, i: F.when(F.col("miss")[i] == 0.0, x)))
    titles = b.tables.movies.select("movieId", "title")
    return scored.join(titles, "movieId", "left").select(
        "movieId",
        "userId",
        "title",
        F.col("high_rating").cast("int"),
        "probability",
        F.map_filter(named, lambda k, v: v.isNotNull()).alias("features"),
    )


# ------------------------------------------------------------- approximate figures


def approx_top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    from cinechrono.operators.approx import frequent_words

    return frequent_words(_rated_word_counts(spark, folder), k)


def approx_distinct_users_per_year(spark: SparkSession, folder: str) -> DataFrame:
    from cinechrono.operators.approx import distinct_users_per_year

    return distinct_users_per_year(_ratings(spark, folder))


def approx_movie_rating_median(spark: SparkSession, folder: str) -> DataFrame:
    from cinechrono.operators.approx import movie_rating_quartiles

    return movie_rating_quartiles(_ratings(spark, folder))


def approx_user_gap_quantiles(
    spark: SparkSession, folder: str, probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
) -> DataFrame:
    from cinechrono.operators.approx import value_quantiles

    return value_quantiles(C.rating_gaps(_ratings(spark, folder)), "gap_days", probabilities)
