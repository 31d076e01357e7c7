"""Feature jobs against their reference SQL on sf0.01.

At this size no word reaches the default threshold of 2000, so the
comparison uses the lowest threshold of the usual sweep, 200."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cinechrono import jobs
from cinechrono.config import FeatureConfig
from cinechrono.operators import profiles as P
from cinechrono.plans.features import FeatureBuild
from cinechrono.sources.tables import MovieTables
from tests.support import assert_same_rows, duck, rows_of_spark

THRESHOLD = 200

CASES = {
    "tag_words": P.tag_words_sql,
    "distinct_views": P.distinct_views_sql,
    "user_ordinal": P.user_ordinal_sql,
    "movie_cumulative": P.movie_cumulative_sql,
    "movie_prev_view": P.movie_prev_view_sql,
    "user_tag_pivot": P.user_tag_pivot_sql,
    "user_tag_cumulative": P.user_tag_cumulative_sql,
    "user_tag_cumulative_sparse": P.user_tag_cumulative_sparse_sql,
    "user_genre_pivot": P.user_genre_pivot_sql,
    "user_genre_cumulative": P.user_genre_cumulative_sql,
    "movie_tag_relevance": P.movie_tag_relevance_sql,
    "movie_genres": P.movie_genres_sql,
    "user_profile": P.user_profile_sql,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001, min_word_freq=THRESHOLD)
    assert df.count() > 0
    assert_same_rows(df, con, CASES[name](THRESHOLD))


def test_training_rows(spark, sf001, con):
    df = jobs.training_table(spark, sf001, min_word_freq=THRESHOLD)
    cols = ["movieId", "userId", "watch_time", "ordinal", "prev_userId", "prev_watch_time", "prev_avg_rating", "high_rating"]
    assert_same_rows(df, con, P.training_rows_sql(THRESHOLD), cols)


def test_training_maps_are_the_previous_viewers_profile(spark, sf001):
    """Each training row's user maps equal the long user profile of the
    previous viewer at that movie, feature by feature, nulls included, and are
    dense over the vocabulary and genre features."""
    b = FeatureBuild.from_folder(spark, sf001, FeatureConfig(min_word_freq=THRESHOLD))
    training = b.training
    assert training.count() > 0
    sizes = training.select(F.size("prev_user_tags").alias("t"), F.size("prev_user_genres").alias("g")).distinct()
    assert sizes.collect() == [(len(b.feature_words()), len(b.profile_genres))]

    long = b.user_profile
    # events of pairs rated with one value only, so (user, movie, time) names one event
    single = long.groupBy("userId", "movieId", "watch_time").agg(F.count_distinct("rating").alias("k")).filter("k = 1")
    profile = long.join(single, ["userId", "movieId", "watch_time"]).select(
        F.col("userId").alias("prev_userId"),
        "movieId",
        F.col("watch_time").alias("prev_watch_time"),
        "kind",
        "feature",
        "avg_rating",
    )
    entries = training.select(
        "movieId",
        "prev_userId",
        "prev_watch_time",
        F.explode(
            F.concat(
                F.transform(F.map_entries("prev_user_tags"), lambda e: F.struct(F.lit("tag").alias("kind"), e["key"].alias("feature"), e["value"].alias("v"))),
                F.transform(F.map_entries("prev_user_genres"), lambda e: F.struct(F.lit("genre").alias("kind"), e["key"].alias("feature"), e["value"].alias("v"))),
            )
        ).alias("x"),
    ).select("movieId", "prev_userId", "prev_watch_time", "x.*")
    matched = entries.join(profile, ["movieId", "prev_userId", "prev_watch_time", "kind", "feature"], "inner")
    assert matched.count() > 0
    assert matched.filter(~F.col("v").eqNullSafe(F.col("avg_rating"))).count() == 0


def test_training_table_is_stored_without_feature_names(spark, sf001):
    """Jobs that only need keys or numbers don't pay for names; readers get them all the same."""
    b = FeatureBuild.from_folder(spark, sf001, FeatureConfig(min_word_freq=THRESHOLD))
    columns = ["movieId", "ordinal", "prev_user_tags", "prev_user_genres", "word_relevance", "genre_flags", "high_rating"]
    read = rows_of_spark(b.training, columns)
    stored = dict(spark.read.parquet(b.store.path("training")).dtypes)
    assert not [c for c, kind in stored.items() if "string" in kind]
    named = P.movie_profile(b.movie_cumulative, b.movie_maps).select("movieId", "ordinal", F.col("word_relevance").alias("w"), F.col("genre_flags").alias("g"))
    joined = b.training.join(named, ["movieId", "ordinal"]).select(*columns[:4], F.col("w").alias("word_relevance"), F.col("g").alias("genre_flags"), "high_rating")
    assert rows_of_spark(joined, columns) == read != []


def test_profiles_by_threshold_equal_single_ones(spark, sf001):
    both = jobs.movie_profile_by_threshold(spark, sf001, thresholds=(THRESHOLD, 100, THRESHOLD))
    columns = ["movieId", "userId", "ordinal", "watch_time", "rating", "avg_rating_cum", "word_relevance", "genre_flags"]
    assert {r["min_word_freq"] for r in both.select("min_word_freq").distinct().collect()} == {100, THRESHOLD}
    single = jobs.movie_profile(spark, sf001, min_word_freq=THRESHOLD)
    assert rows_of_spark(both.where(f"min_word_freq = {THRESHOLD}"), columns) == rows_of_spark(single, columns)


def test_user_history_is_the_users_events_in_watch_order(spark, sf001):
    per_user = jobs.tag_words(spark, sf001, min_word_freq=THRESHOLD).groupBy("userId").count()
    user, events = per_user.orderBy("count", ascending=False).first()
    rows = jobs.user_history(spark, sf001, user_id=user, min_word_freq=THRESHOLD).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, events + 1))
    order = [(r["watch_time"], str(r["movieId"]), r["tag_time"]) for r in rows]
    assert order == sorted(order)


def test_profiles_over_thousands_of_words(spark, data_dir):
    """One more tag brings 2,100 made-up words.  Every event then has all of them
    as features, and other users' figures for the earlier words stay as they were."""
    tables = MovieTables.load(spark, os.path.join(data_dir, "sf0.001"))
    config = FeatureConfig(min_word_freq=0)
    few = FeatureBuild(spark, tables, config)
    tagged = few.enriched.orderBy("userId", "movieId", "tag_time").first()
    text = " ".join(f"madeup{i}" for i in range(2100))
    long_tag = tables.tags.where((F.col("userId") == tagged["userId"]) & (F.col("movieId") == tagged["movieId"]))
    long_tag = long_tag.limit(1).withColumn("tag", F.lit(text))
    many = FeatureBuild(spark, replace(tables, tags=tables.tags.union(long_tag)), config)

    assert len(many.feature_words()) == len(few.feature_words()) + 2100 > config.max_literal_catalogue
    sizes = many.user_profile_maps.select(F.size("tags")).distinct().collect()
    assert sizes == [(len(many.feature_words()),)]
    own = many.user_profile.where(F.col("feature").startswith("madeup") & (F.col("n") > 0))
    assert own.select("userId").distinct().collect() == [(tagged["userId"],)]

    def others(build):
        rows = build.user_profile.where((F.col("userId") != tagged["userId"]) & ~F.col("feature").startswith("madeup"))
        return rows.groupBy().agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).collect()

    assert others(many) == others(few)
    assert many.training.count() == few.training.count() > 0
