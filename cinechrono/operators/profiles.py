"""Views, pivots and running profiles built from word-bearing rated tag events.

Input is the table of surviving tag events (one row per rated tag event with
at least one vocabulary word; columns userId, movieId, tag, tag_time,
watch_time, rating, relevance, relevance_filled, title, genres_list, words).

Pivots are produced *long* (one row per view and feature) instead of one
column per word: the feature list is data-dependent, and long rows keep the
schema fixed.  A per-view pivot row is computed from that view's own small
map of features, so building the grid never looks a feature up in a large map.
Running sums per (user, feature) or per movie use ``ordered_scan``, which stays
balanced when one user or one movie holds a large share of the events.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinechrono.config import FeatureConfig
from cinechrono.functions.text import string_array
from cinechrono.functions.timeops import floor_div, time_bucket
from cinechrono.operators.scan import catalogue_scan, ordered_scan, running_arrays

VIEW = ["userId", "movieId", "watch_time"]
EVENT = ["userId", "movieId", "watch_time", "rating"]


def _text(col: str) -> Column:
    return F.col(col).cast("string")


def user_view_order() -> list[Column]:
    """Watch time, then movie id compared as text, then rating."""
    return [F.col("watch_time"), _text("movieId"), F.col("rating")]


def movie_view_order() -> list[Column]:
    """Watch time, then user id compared as text, then rating."""
    return [F.col("watch_time"), _text("userId"), F.col("rating")]


def _day(cfg: FeatureConfig) -> Column:
    return time_bucket(F.col("watch_time"), cfg.bucket_seconds)


def _ordinal_block(cfg: FeatureConfig) -> Column:
    return floor_div(F.col("ordinal").cast("bigint"), cfg.ordinal_bucket)


def _grid(df: DataFrame, catalogue: Sequence[str], name: str) -> DataFrame:
    """One row per input row and catalogue entry (a generator, not a join)."""
    return df.withColumn(name, F.explode(string_array(list(catalogue))))


# ---------------------------------------------------------------- user side


def user_views(words: DataFrame) -> DataFrame:
    """Distinct (user, movie, watch time) views with the view's word map
    (word -> mean rating of the view's rows holding it).  Both aggregations
    are partial before their shuffle, so a view with very many tag rows sends
    one partial row per word and input partition."""
    exploded = words.select(*VIEW, "rating", F.explode("words").alias("word"))
    per_word = exploded.groupBy(*VIEW, "word").agg(F.avg("rating").alias("r"))
    return per_word.groupBy(*VIEW).agg(F.map_from_entries(F.collect_list(F.struct("word", "r"))).alias("word_rating"))


def user_ordinal(words: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    views = words.select(*VIEW)
    numbered = ordered_scan(views, ["userId"], user_view_order()[:2], _day(cfg), dedup=True, number="ordinal")
    return numbered.select(*VIEW, "ordinal")


def user_tag_pivot(words: DataFrame, vocab: Sequence[str]) -> DataFrame:
    grid = _grid(user_views(words), vocab, "word")
    r = F.col("word_rating")[F.col("word")]
    return grid.select(
        *VIEW,
        "word",
        F.when(r.isNotNull(), 1).otherwise(0).alias("used"),
        F.coalesce(r, F.lit(0.0)).alias("rating"),
    )


def _catalogue(values: Sequence[str], name: str) -> Column:
    """An ``array<struct<name:string>>`` literal in the given order.  Spark parses its one
    string while planning; a ``transform`` would make the array again for every row."""
    return F.from_json(F.lit(json.dumps([{name: v} for v in values])), f"array<struct<{name}:string>>")


def _places(found: Column, values: Sequence[str], first: int = 0) -> Column:
    """The places, counted from ``first``, of the strings of ``found`` that are in ``values``."""
    catalogue = string_array(list(values))
    known = F.filter(F.transform(found, lambda v: F.array_position(catalogue, v)), lambda i: i > 0)
    return F.transform(known, lambda i: (i + (first - 1)).cast("int"))


def user_tag_cumulative(words: DataFrame, vocab: Sequence[str], cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    views = user_views(words)
    numbered = ordered_scan(views, ["userId"], user_view_order()[:2], _day(cfg), number="ordinal")

    def values(e: Column) -> dict[str, Column]:
        r = F.col("word_rating")[e["word"]]
        return {
            "cum_used": F.when(r.isNotNull(), 1).otherwise(0).cast("bigint"),
            "cum_rating": F.coalesce(r, F.lit(0.0)),
        }

    cum = catalogue_scan(
        numbered.select("userId", "movieId", "ordinal", "word_rating"),
        "userId", "ordinal", cfg.events_per_slice(len(vocab)), _catalogue(vocab, "word"), values,
        _places(F.map_keys("word_rating"), vocab),
    )
    return cum.select("userId", "movieId", "ordinal", "word", "cum_used", "cum_rating")


def user_tag_cumulative_sparse(words: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Running sums per user and word, only at the views that use the word, so
    the result grows with the words used and not with the vocabulary."""
    numbered = ordered_scan(user_views(words), ["userId"], user_view_order()[:2], _day(cfg), number="ordinal")
    used = numbered.select("userId", "movieId", "ordinal", F.explode("word_rating").alias("word", "word_rating"))
    sums = {"cum_rating": F.col("word_rating")}
    cum = ordered_scan(used, ["userId", "word"], [F.col("ordinal")], _ordinal_block(cfg), number="uses", sums=sums)
    return cum.select("userId", "movieId", "ordinal", "word", F.col("uses").cast("bigint").alias("cum_used"), "cum_rating")


def genre_views(words: DataFrame) -> DataFrame:
    """Views of titled movies with a non-empty genre list, with the mean rating."""
    kept = words.filter(F.col("title").isNotNull() & (F.size("genres_list") > 0))
    return kept.groupBy(*VIEW, "title").agg(
        F.avg("rating").alias("view_rating"), F.max("genres_list").alias("genres_list")
    )


def user_genre_pivot(words: DataFrame, genres: Sequence[str]) -> DataFrame:
    grid = _grid(genre_views(words), genres, "genre")
    has = F.array_contains(F.col("genres_list"), F.col("genre"))
    return grid.select(
        *VIEW,
        "title",
        "genre",
        F.when(has, 1).otherwise(0).alias("has_genre"),
        F.when(has, F.col("view_rating")).otherwise(F.lit(0.0)).alias("rating"),
    )


def user_genre_cumulative(words: DataFrame, genres: Sequence[str], cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    views = genre_views(words)
    numbered = ordered_scan(views, ["userId"], user_view_order()[:2], _day(cfg), number="ordinal")

    def values(e: Column) -> dict[str, Column]:
        has = F.array_contains(F.col("genres_list"), e["genre"])
        return {
            "cum_has": F.when(has, 1).otherwise(0).cast("bigint"),
            "cum_rating": F.when(has, F.col("view_rating")).otherwise(F.lit(0.0)),
        }

    cum = catalogue_scan(
        numbered.select("userId", "movieId", "ordinal", "genres_list", "view_rating"),
        "userId", "ordinal", cfg.events_per_slice(len(genres)), _catalogue(genres, "genre"), values,
    )
    return cum.select("userId", "movieId", "ordinal", "genre", "cum_has", "cum_rating")


def relevance_pivot_filled(words: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """Per (user, movie, watch time, rating) and word: indicator and mean filled
    relevance of the view's rows holding the word."""
    exploded = words.select(*EVENT, "relevance_filled", F.explode("words").alias("word"))
    per_word = exploded.groupBy(*EVENT, "word").agg(F.avg("relevance_filled").alias("x"))
    views = per_word.groupBy(*EVENT).agg(F.map_from_entries(F.collect_list(F.struct("word", "x"))).alias("m"))
    grid = _grid(views, vocab, "word")
    x = F.col("m")[F.col("word")]
    return grid.select(
        *EVENT,
        "word",
        F.when(x.isNotNull(), 1).otherwise(0).alias("used"),
        F.coalesce(x, F.lit(0.0)).alias("rlvnc"),
    )


def user_events(words: DataFrame) -> DataFrame:
    """Distinct (user, movie, watch time, rating) events with their words (any
    of the event's rows) and genres (the movie's list; none without a title).
    The word lists are gathered as a set, so partial aggregation before the
    shuffle collapses an event's repeated lists."""
    return words.groupBy(*EVENT).agg(
        F.array_distinct(F.flatten(F.collect_set("words"))).alias("event_words"),
        F.max("title").alias("title"),
        F.max("genres_list").alias("genres_list"),
    ).withColumn(
        "event_genres",
        F.when(F.col("title").isNotNull(), F.coalesce(F.col("genres_list"), F.array().cast("array<string>"))).otherwise(
            F.array().cast("array<string>")
        ),
    )


def profile_genres(words: DataFrame) -> DataFrame:
    """Genres of titled events: the genre features of the user profile."""
    titled = words.filter(F.col("title").isNotNull())
    return titled.select(F.explode("genres_list").alias("genre")).distinct()


def catalogue_genres(words: DataFrame) -> DataFrame:
    """Genres of the movies of surviving events with a non-empty list."""
    return words.select(F.explode("genres_list").alias("genre")).distinct()


def numbered_user_events(words: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """``user_events`` numbered 1..n per user in watch order (ties: movie id as
    text, then rating)."""
    return ordered_scan(user_events(words), ["userId"], user_view_order(), _day(cfg), number="ordinal")


def user_profile_arrays(
    numbered: DataFrame, vocab: Sequence[str], genres: Sequence[str], cfg: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """The user profile, one row per event of ``numbered_user_events``.  The arrays
    ``n`` and ``avg_rating`` have one element per feature, words first and then genres,
    each in the given order: n counts the user's events so far (this one included)
    having the feature, avg_rating is their mean rating rounded half-up to two places
    (null before the first)."""
    has = F.concat(_places(F.col("event_words"), vocab), _places(F.col("event_genres"), genres, len(vocab)))
    cells = F.transform(has, lambda i: F.struct(i.alias("i"), F.lit(1).alias("n"), F.col("rating").alias("total")))
    features = len(vocab) + len(genres)
    events = numbered.select(*EVENT, "ordinal", cells.alias("cells"))
    return running_arrays(
        events, "userId", "ordinal", cfg.events_per_slice(features), features, F.col("cells"), {"avg_rating": ("total", "n")}
    ).drop("cells")


def profile_rows(arrays: DataFrame, vocab: Sequence[str], genres: Sequence[str]) -> DataFrame:
    """The long user profile, one row per user event and feature, from
    ``user_profile_arrays`` (a narrow explode).  Keeps watch_time and rating so the
    rows can be matched to the exact event later."""
    kinds = string_array(["tag"] * len(vocab) + ["genre"] * len(genres))
    cells = F.arrays_zip(kinds.alias("kind"), string_array([*vocab, *genres]).alias("feature"), "n", "avg_rating")
    return arrays.select(*EVENT, "ordinal", F.explode(cells).alias("r")).select(
        *EVENT, "ordinal", "r.kind", "r.feature", F.col("r.n").cast("bigint").alias("n"), "r.avg_rating"
    )


def feature_maps(values: str, vocab: Sequence[str], genres: Sequence[str]) -> tuple[Column, Column]:
    """Maps word -> value and genre -> value from an array of ``user_profile_arrays``
    (null maps of a null array)."""

    def named(names: Sequence[str], first: int) -> Column:
        # the map of places is a constant, so its keys are not checked again for every row;
        # that needs a sequence, as Spark evaluates a transform for each row
        numbers = F.sequence(F.lit(first), F.lit(first + len(names) - 1)) if names else F.array().cast("array<int>")
        places = F.map_from_arrays(string_array(list(names)), numbers)
        return F.when(F.col(values).isNotNull(), F.transform_values(places, lambda _, i: F.get(values, i)))

    return named(vocab, 0), named(genres, len(vocab))


# ---------------------------------------------------------------- movie side


def movie_views(words: DataFrame) -> DataFrame:
    return words.groupBy("movieId", "userId", "watch_time", "rating").agg(F.count(F.lit(1)).alias("n_tag_rows"))


def movie_cumulative(words: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Per movie, views in watch order with running sum and mean of ratings and
    the previous view's user, time, rating and running mean."""
    views = words.select("movieId", "userId", "watch_time", "rating")
    scanned = ordered_scan(
        views,
        ["movieId"],
        movie_view_order(),
        _day(cfg),
        dedup=True,
        number="ordinal",
        sums={"cum_rating": F.col("rating")},
        prev_sums={"prev_cum_rating": "cum_rating"},
        lags={
            "prev_userId": F.col("userId"),
            "prev_watch_time": F.col("watch_time"),
            "prev_rating": F.col("rating"),
        },
    )
    return scanned.select(
        "movieId",
        "userId",
        "watch_time",
        "rating",
        "ordinal",
        "cum_rating",
        (F.col("cum_rating") / F.col("ordinal")).alias("avg_rating_cum"),
        "prev_userId",
        "prev_watch_time",
        "prev_rating",
        (F.col("prev_cum_rating") / (F.col("ordinal") - 1)).alias("prev_avg_rating"),
    )


def movie_word_relevance(words: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """Per movie with any non-null relevance: ``word_relevance``, a map over the
    whole vocabulary of the mean relevance of the movie's events holding the
    word (0.0 if none).

    Means are aggregated sparsely per (movie, word met) with partial
    aggregation; each movie's dense map is then filled from its own small map
    of met words, so no movies-times-vocabulary grid is joined or shuffled.
    """
    scored = words.filter(F.col("relevance").isNotNull())
    sparse = (
        scored.select("movieId", "relevance", F.explode("words").alias("word"))
        .groupBy("movieId", "word")
        .agg(F.avg("relevance").alias("mean_relevance"))
        .groupBy("movieId")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "mean_relevance"))).alias("__met"))
    )
    names = string_array(list(vocab))
    zeros = F.map_from_arrays(names, F.array_repeat(F.lit(0.0), len(vocab)))
    # map_zip_with matches keys through a hash index, linear in the map sizes
    dense = F.map_zip_with(zeros, F.col("__met"), lambda _, zero, met: F.coalesce(met, zero))
    return sparse.select("movieId", dense.alias("word_relevance"))


def movie_tag_relevance(words: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """Per movie with any non-null relevance, and every vocabulary word: mean
    relevance of the movie's events holding the word (0.0 if none)."""
    maps = movie_word_relevance(words, vocab)
    return maps.select("movieId", F.explode("word_relevance").alias("word", "mean_relevance"))


def movie_genre_lists(words: DataFrame) -> DataFrame:
    return words.filter(F.size("genres_list") > 0).select("movieId", "genres_list").distinct()


def movie_genres(words: DataFrame, genres: Sequence[str]) -> DataFrame:
    grid = _grid(movie_genre_lists(words), genres, "genre")
    return grid.select(
        "movieId",
        "genre",
        F.when(F.array_contains("genres_list", F.col("genre")), 1).otherwise(0).cast("int").alias("flag"),
    )


def movie_catalogue_maps(words: DataFrame, vocab: Sequence[str], genres: Sequence[str]) -> DataFrame:
    """Per movie of the events: ``word_relevance`` (dense over the vocabulary,
    null when the movie has no relevance) and ``genre_flags`` (dense over the
    genre catalogue, null without genres)."""
    rel = movie_word_relevance(words, vocab)
    cat = string_array(list(genres))
    flags = (
        words.select("movieId", "genres_list")
        .groupBy("movieId")
        .agg(F.max("genres_list").alias("gl"))
        .select(
            "movieId",
            F.when(
                F.size("gl") > 0,
                F.map_from_arrays(
                    cat, F.transform(cat, lambda g: F.when(F.array_contains(F.col("gl"), g), 1).otherwise(0))
                ),
            ).alias("genre_flags"),
        )
    )
    return flags.join(rel, "movieId", "left")


def movie_profile(movie_cum: DataFrame, movie_maps: DataFrame) -> DataFrame:
    return movie_cum.join(movie_maps, "movieId", "left").select(
        "movieId",
        "userId",
        "ordinal",
        "watch_time",
        "rating",
        "avg_rating_cum",
        "word_relevance",
        "genre_flags",
        "prev_userId",
        "prev_watch_time",
        "prev_rating",
        "prev_avg_rating",
    )


# Reference SQL (DuckDB dialect) over the raw tables, compared by the tests.
# Each takes the vocabulary threshold; the constants use the default 2000.


def tag_words_cte(min_word_freq: int = 2000) -> str:
    """CTEs ending in ``tw`` (surviving tag events) and ``vocab`` (word, n)."""
    from cinechrono.operators.enrichment import TAG_ENRICHMENT_SQL
    from cinechrono.operators.words import CLEAN_TOKENS_SQL, LEMMA_MAP_CTE

    return f"""WITH {LEMMA_MAP_CTE},
en AS ({TAG_ENRICHMENT_SQL}),
et AS (SELECT en.*, {CLEAN_TOKENS_SQL} AS tokens FROM en, lm),
wc AS (SELECT w AS word, count(*) AS n FROM et, unnest(tokens) AS u(w) GROUP BY w),
vocab AS (SELECT word, n FROM wc WHERE length(word) > 1 AND n > {int(min_word_freq)}),
vl AS (SELECT coalesce(list(word ORDER BY n DESC, word), []::VARCHAR[]) AS words FROM vocab),
tw0 AS (SELECT et.* EXCLUDE (tokens), list_filter(vl.words, lambda w: list_contains(et.tokens, w)) AS words
        FROM et, vl),
tw AS (SELECT * FROM tw0 WHERE len(words) > 0)"""


def tag_words_sql(min_word_freq: int = 2000) -> str:
    return f"""{tag_words_cte(min_word_freq)}
SELECT userId, movieId, tag_time, watch_time, rating, relevance, words, CAST(len(words) AS INTEGER) AS num_words
FROM tw"""


def distinct_views_sql(min_word_freq: int = 2000) -> str:
    return f"""{tag_words_cte(min_word_freq)}
SELECT movieId, userId, watch_time, rating, count(*) AS n_tag_rows FROM tw GROUP BY ALL"""


def user_ordinal_sql(min_word_freq: int = 2000) -> str:
    return f"""{tag_words_cte(min_word_freq)},
v AS (SELECT DISTINCT userId, movieId, watch_time FROM tw)
SELECT userId, movieId, watch_time,
       CAST(row_number() OVER (PARTITION BY userId ORDER BY watch_time, CAST(movieId AS VARCHAR)) AS INTEGER) AS ordinal
FROM v"""


def movie_cumulative_sql(min_word_freq: int = 2000) -> str:
    return f"""{tag_words_cte(min_word_freq)},
v AS (SELECT DISTINCT movieId, userId, watch_time, rating FROM tw),
n AS (SELECT *, row_number() OVER w AS ordinal,
             sum(rating) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_rating
      FROM v WINDOW w AS (PARTITION BY movieId ORDER BY watch_time, CAST(userId AS VARCHAR), rating))
SELECT movieId, userId, watch_time, rating, CAST(ordinal AS INTEGER) AS ordinal, cum_rating,
       cum_rating / ordinal AS avg_rating_cum
FROM n"""


def movie_prev_view_sql(min_word_freq: int = 2000) -> str:
    return f"""WITH c AS ({movie_cumulative_sql(min_word_freq)}),
p AS (SELECT *, lag(userId) OVER w AS prev_userId, lag(watch_time) OVER w AS prev_watch_time,
             lag(avg_rating_cum) OVER w AS prev_avg_rating
      FROM c WINDOW w AS (PARTITION BY movieId ORDER BY ordinal))
SELECT movieId, userId, watch_time, rating, ordinal, avg_rating_cum, prev_userId, prev_watch_time, prev_avg_rating
FROM p WHERE ordinal >= 2"""


def user_tag_pivot_sql(min_word_freq: int = 2000) -> str:
    return f"""{tag_words_cte(min_word_freq)},
v AS (SELECT DISTINCT userId, movieId, watch_time FROM tw),
ex AS (SELECT userId, movieId, watch_time, rating, unnest(words) AS word FROM tw),
ag AS (SELECT userId, movieId, watch_time, word, avg(rating) AS r FROM ex GROUP BY ALL)
SELECT v.userId, v.movieId, v.watch_time, vocab.word, CASE WHEN ag.r IS NULL THEN 0 ELSE 1 END AS used,
       coalesce(ag.r, 0.0) AS rating
FROM v CROSS JOIN vocab LEFT JOIN ag USING (userId, movieId, watch_time, word)"""


def user_tag_cumulative_sql(min_word_freq: int = 2000) -> str:
    return f"""{tag_words_cte(min_word_freq)},
v AS (SELECT DISTINCT userId, movieId, watch_time FROM tw),
vo AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY watch_time, CAST(movieId AS VARCHAR)) AS ordinal
       FROM v),
ex AS (SELECT userId, movieId, watch_time, rating, unnest(words) AS word FROM tw),
ag AS (SELECT userId, movieId, watch_time, word, avg(rating) AS r FROM ex GROUP BY ALL),
p AS (SELECT vo.userId, vo.movieId, vo.ordinal, vocab.word, CASE WHEN ag.r IS NULL THEN 0 ELSE 1 END AS used,
             coalesce(ag.r, 0.0) AS rating
      FROM vo CROSS JOIN vocab LEFT JOIN ag USING (userId, movieId, watch_time, word))
SELECT userId, movieId, CAST(ordinal AS INTEGER) AS ordinal, word, CAST(sum(used) OVER w AS BIGINT) AS cum_used,
       sum(rating) OVER w AS cum_rating
FROM p WINDOW w AS (PARTITION BY userId, word ORDER BY ordinal ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def user_tag_cumulative_sparse_sql(min_word_freq: int = 2000) -> str:
    return f"""{tag_words_cte(min_word_freq)},
v AS (SELECT DISTINCT userId, movieId, watch_time FROM tw),
vo AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY watch_time, CAST(movieId AS VARCHAR)) AS ordinal
       FROM v),
ex AS (SELECT userId, movieId, watch_time, rating, unnest(words) AS word FROM tw),
ag AS (SELECT userId, movieId, watch_time, word, avg(rating) AS r FROM ex GROUP BY ALL)
SELECT userId, movieId, CAST(ordinal AS INTEGER) AS ordinal, word, count(*) OVER w AS cum_used, sum(r) OVER w AS cum_rating
FROM ag JOIN vo USING (userId, movieId, watch_time)
WINDOW w AS (PARTITION BY userId, word ORDER BY ordinal ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def _genre_views_cte(min_word_freq: int) -> str:
    return f"""{tag_words_cte(min_word_freq)},
gv AS (SELECT userId, movieId, watch_time, title, avg(rating) AS vr, max(genres_list) AS gl FROM tw
       WHERE title IS NOT NULL AND len(genres_list) > 0 GROUP BY userId, movieId, watch_time, title),
g AS (SELECT DISTINCT unnest(gl) AS genre FROM gv),
gp AS (SELECT gv.*, g.genre, CASE WHEN list_contains(gl, g.genre) THEN 1 ELSE 0 END AS has_genre,
              CASE WHEN list_contains(gl, g.genre) THEN vr ELSE 0.0 END AS rating
       FROM gv CROSS JOIN g)"""


def user_genre_pivot_sql(min_word_freq: int = 2000) -> str:
    return f"""{_genre_views_cte(min_word_freq)}
SELECT userId, movieId, watch_time, title, genre, has_genre, rating FROM gp"""


def user_genre_cumulative_sql(min_word_freq: int = 2000) -> str:
    return f"""{_genre_views_cte(min_word_freq)},
o AS (SELECT *, row_number() OVER (PARTITION BY userId, genre ORDER BY watch_time, CAST(movieId AS VARCHAR))
                AS ordinal FROM gp)
SELECT userId, movieId, CAST(ordinal AS INTEGER) AS ordinal, genre, CAST(sum(has_genre) OVER w AS BIGINT) AS cum_has,
       sum(rating) OVER w AS cum_rating
FROM o WINDOW w AS (PARTITION BY userId, genre ORDER BY ordinal ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def movie_tag_relevance_sql(min_word_freq: int = 2000) -> str:
    return f"""{tag_words_cte(min_word_freq)},
sc AS (SELECT * FROM tw WHERE relevance IS NOT NULL),
mv AS (SELECT DISTINCT movieId FROM sc),
ex AS (SELECT movieId, relevance, unnest(words) AS word FROM sc),
ag AS (SELECT movieId, word, avg(relevance) AS r FROM ex GROUP BY ALL)
SELECT mv.movieId, vocab.word, coalesce(ag.r, 0.0) AS mean_relevance
FROM mv CROSS JOIN vocab LEFT JOIN ag USING (movieId, word)"""


def movie_genres_sql(min_word_freq: int = 2000) -> str:
    return f"""{tag_words_cte(min_word_freq)},
mg AS (SELECT DISTINCT movieId, genres_list FROM tw WHERE len(genres_list) > 0),
g AS (SELECT DISTINCT unnest(genres_list) AS genre FROM mg)
SELECT movieId, genre, CASE WHEN list_contains(genres_list, genre) THEN 1 ELSE 0 END AS flag
FROM mg CROSS JOIN g"""


def user_profile_sql(min_word_freq: int = 2000) -> str:
    """Ratings are half steps, so a mean is k / (2n) exactly; rounding half-up
    is done on that fraction with integers, not on its binary double."""
    return f"""{tag_words_cte(min_word_freq)},
ev AS (SELECT userId, movieId, watch_time, rating, list_distinct(flatten(list(words))) AS ew,
              max(title) AS title, max(genres_list) AS gl
       FROM tw GROUP BY userId, movieId, watch_time, rating),
evn AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY watch_time, CAST(movieId AS VARCHAR), rating)
                  AS ordinal,
               CASE WHEN title IS NOT NULL THEN coalesce(gl, []::VARCHAR[]) ELSE []::VARCHAR[] END AS eg
        FROM ev),
feats AS (SELECT 'tag' AS kind, word AS feature FROM vocab
          UNION SELECT DISTINCT 'genre' AS kind, unnest(gl) AS feature FROM ev WHERE title IS NOT NULL),
grid AS (SELECT evn.*, feats.kind, feats.feature,
                CASE WHEN (feats.kind = 'tag' AND list_contains(ew, feats.feature))
                       OR (feats.kind = 'genre' AND list_contains(eg, feats.feature)) THEN 1 ELSE 0 END AS has
         FROM evn CROSS JOIN feats),
cum AS (SELECT *, sum(has) OVER w AS n, sum(has * rating) OVER w AS s
        FROM grid WINDOW w AS (PARTITION BY userId, kind, feature ORDER BY ordinal
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT userId, movieId, CAST(ordinal AS INTEGER) AS ordinal, kind, feature, CAST(n AS BIGINT) AS n,
       CASE WHEN n = 0 THEN NULL ELSE ((CAST(2 * s AS BIGINT) * 100 + n) // (2 * n)) / 100.0 END AS avg_rating
FROM cum"""


def training_rows_sql(min_word_freq: int = 2000) -> str:
    """Scalar columns of the training table (feature maps are checked through
    the user profile and movie relevance they are built from)."""
    return f"""WITH p AS ({movie_prev_view_sql(min_word_freq)})
SELECT movieId, userId, watch_time, ordinal, prev_userId, prev_watch_time, prev_avg_rating,
       CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS high_rating
FROM p"""


TAG_WORDS_SQL = tag_words_sql()
DISTINCT_VIEWS_SQL = distinct_views_sql()
USER_ORDINAL_SQL = user_ordinal_sql()
MOVIE_CUMULATIVE_SQL = movie_cumulative_sql()
MOVIE_PREV_VIEW_SQL = movie_prev_view_sql()
USER_TAG_PIVOT_SQL = user_tag_pivot_sql()
USER_TAG_CUMULATIVE_SQL = user_tag_cumulative_sql()
USER_GENRE_PIVOT_SQL = user_genre_pivot_sql()
USER_GENRE_CUMULATIVE_SQL = user_genre_cumulative_sql()
MOVIE_TAG_RELEVANCE_SQL = movie_tag_relevance_sql()
MOVIE_GENRES_SQL = movie_genres_sql()
USER_PROFILE_SQL = user_profile_sql()
USER_TAG_CUMULATIVE_SPARSE_SQL = user_tag_cumulative_sparse_sql()
