"""Hand-made tables for edge cases: cleaning order, floored days, one-value
histograms, ties, null keys, never-met features and metrics with ties."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cinechrono.operators import chronology as C
from cinechrono.operators import enrichment as E
from cinechrono.operators import relevance as R
from cinechrono.operators import profiles, scan
from cinechrono.operators.words import TextRules, clean_text, split_genres, tokenize

T = dt.datetime
TAGS = "userId bigint, movieId bigint, tag string, timestamp timestamp_ntz"
RATINGS = "userId bigint, movieId bigint, rating double, timestamp timestamp_ntz"


def _rules(spark, lemmas=None, stops=None):
    lem = spark.createDataFrame(list((lemmas or {"movies": "movie", "was": "wa"}).items()), "word string, lemma string")
    st = spark.createDataFrame([(w,) for w in (stops or ["was", "the", "a"])], "word string")
    return TextRules.load(lem, st)


def test_cleaning_order_and_empties(spark):
    # made-up tag texts, one per cleaning rule (including a byte-string wrapper)
    texts = [None, "", "***", " a b c d ", "b Movie", "B Movie", "café_x-y", "sci-fi Sci FI", "b'movies was'"]
    tags = spark.createDataFrame([(1, i, t, T(2000, 1, 1)) for i, t in enumerate(texts)], TAGS)
    got = {r["movieId"]: (r["clean"], list(r["tokens"])) for r in clean_text(tags, _rules(spark)).collect()}
    assert got[0] == ("nan", ["nan"])
    assert got[1] == ("", [])
    assert got[2] == ("", [])
    assert got[3] == ("b d", ["b", "d"])
    assert got[4] == ("movie", ["movie"])
    assert got[5] == ("b movie", ["b", "movie"])
    assert got[6] == ("café_x y", ["café_x", "y"])
    assert got[7] == ("sci fi sci fi", ["sci", "fi", "sci", "fi"])
    # 'b' wrapper removed, plural lemmatised, 'was' becomes 'wa' and survives the stop list
    assert got[8] == ("movie wa", ["movie", "wa"])


def test_tokenize_keeps_repeats(spark):
    tags = spark.createDataFrame([(1, 1, "Good  good!!", T(2000, 1, 1))], TAGS)
    assert tokenize(tags).collect()[0]["tokens"] == ["good", "good"]


def test_split_genres_pipe_is_literal(spark):
    movies = spark.createDataFrame(
        [(1, "x", "Drama|Comedy|Drama|"), (2, "y", None), (3, "z", "drama|Drama")], "movieId bigint, title string, genres string"
    )
    got = sorted((r["movieId"], r["genre"], r["position"]) for r in split_genres(movies).collect())
    assert got == [(1, "Comedy", 2), (1, "Drama", 1), (3, "Drama", 2), (3, "drama", 1)]


def test_gaps_are_floored_elapsed_days(spark):
    rows = [
        (1, 1, 3.0, T(2000, 1, 1, 23)),
        (1, 2, 3.0, T(2000, 1, 2, 1)),
        (1, 3, 3.0, T(2000, 1, 4, 1)),
        (2, 1, 3.0, T(2000, 1, 1)),
        (2, 1, 3.0, T(2000, 1, 1)),
    ]
    gaps = C.rating_gaps(spark.createDataFrame(rows, RATINGS)).orderBy("userId", "timestamp").collect()
    assert [(g["userId"], g["gap_days"], g["gap_seconds"]) for g in gaps] == [(1, 0, 7200), (1, 2, 172800)]
    lag = C.rating_lag(spark.createDataFrame(rows, RATINGS)).filter("userId = 2").collect()
    assert len(lag) == 1 and lag[0]["prev_time"] is None


def test_histogram_one_value_and_closed_last_bin(spark):
    rows = [(u, 1, 3.0, T(2001, 1, 1)) for u in (1, 2, 3)]
    rows += [(u, 2, 3.0, T(2001, 1, 1) + dt.timedelta(days=d)) for u, d in ((1, 10), (2, 10), (3, 10))]
    rows += [(9, 5, 1.0, T(1999, 3, 1)), (9, 6, 1.0, T(1999, 3, 1))]
    h = C.yearly_histogram(spark.createDataFrame(rows, RATINGS)).orderBy("year", "bin").collect()
    y1999 = [r for r in h if r["year"] == 1999]
    assert [r["count"] for r in y1999] == [0, 0, 2, 0, 0]
    assert y1999[0]["lower"] == -0.5 and y1999[-1]["upper"] == 0.5
    y2001 = [r for r in h if r["year"] == 2001]
    assert [r["count"] for r in y2001] == [0, 0, 6, 0, 0]
    assert math.isclose(sum(r["density"] * (r["upper"] - r["lower"]) for r in y2001), 1.0)


def test_movie_ties_broken_by_user_id_as_text(spark):
    rows = [(10, 1, 4.0, T(2000, 1, 1)), (9, 1, 2.0, T(2000, 1, 1))]
    h = C.movie_history_all(spark.createDataFrame(rows, RATINGS)).orderBy("ordinal").collect()
    assert [r["userId"] for r in h] == [10, 9]
    assert h[1]["prev_userId"] == 10 and h[1]["prev_avg_rating"] == 4.0 and h[1]["avg_rating_cum"] == 3.0


def test_null_tag_matches_null_genome_text(spark):
    tags = spark.createDataFrame([(1, 1, None, T(2000, 1, 1)), (1, 1, "x", T(2000, 1, 2))], TAGS)
    relevant = spark.createDataFrame([(1, None, 0.5), (1, "X", 0.7)], "movieId bigint, tag string, relevance double")
    got = sorted((r["tag"] or "", r["relevance"]) for r in R.tag_relevance_join(tags, relevant).collect())
    assert got == [("", 0.5), ("x", None)]


def test_watch_time_is_earliest_of_tag_and_rating(spark):
    tags = spark.createDataFrame([(1, 1, "a", T(2000, 1, 5)), (1, 1, "b", T(2000, 1, 2))], TAGS)
    ratings = spark.createDataFrame([(1, 1, 4.0, T(2000, 1, 3))], RATINGS)
    w = E.watch_time(tags, ratings).collect()[0]
    assert w["watch_time"] == T(2000, 1, 2) and w["n_tags"] == 2


@pytest.mark.parametrize("bucket_width", [1, 3, 1000])
def test_scan_matches_plain_window_for_any_bucket(spark, bucket_width):
    from pyspark.sql import Window

    rows = [(k, i, float((i * 7) % 5)) for k in (1, 2) for i in range(30)]
    df = spark.createDataFrame(rows, "k bigint, i bigint, v double")
    got = scan.ordered_scan(
        df, ["k"], [F.col("i")], F.floor(F.col("i") / bucket_width), number="n",
        sums={"s": F.col("v")}, prev_sums={"ps": "s"}, lags={"prev": F.col("v")},
        totals={"mx": ("max", F.col("v")), "cnt": ("count", F.lit(1))},
    )
    w = Window.partitionBy("k").orderBy("i")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "k", "i", "v", F.row_number().over(w).alias("n"), F.sum("v").over(run).alias("s"),
        F.lag(F.sum("v").over(run)).over(w).alias("ps"), F.lag("v").over(w).alias("prev"),
        F.max("v").over(Window.partitionBy("k")).alias("mx"), F.count(F.lit(1)).over(Window.partitionBy("k")).alias("cnt"),
    )
    cols = ["k", "i", "v", "n", "s", "ps", "prev", "mx", "cnt"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_catalogue_scan_matches_plain_window_for_any_block(spark, block):
    from pyspark.sql import Window

    # key 1 has a long history, key 2 a short one, key 3 a single row
    rows = [(1, i, ["x", "y"][: i % 3], float(i % 5)) for i in range(1, 26)]
    rows += [(2, i, ["y"] if i % 2 else [], 2.5) for i in range(1, 6)] + [(3, 1, [], 1.0)]
    df = spark.createDataFrame(rows, "k bigint, pos int, items array<string>, v double")
    catalogue = F.array(*[F.struct(F.lit(f).alias("name")) for f in ("x", "y", "z")])

    def values(e):
        hit = F.array_contains("items", e["name"]).cast("bigint")
        return {"n": hit, "s": hit * F.col("v")}

    got = scan.catalogue_scan(df, "k", "pos", block, catalogue, values)
    grid = df.withColumn("name", F.explode(F.array(F.lit("x"), F.lit("y"), F.lit("z"))))
    grid = grid.withColumn("hit", F.array_contains("items", F.col("name")).cast("bigint"))
    w = Window.partitionBy("k", "name").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    want = grid.select("k", "pos", "name", F.sum("hit").over(w).alias("n"), F.sum(F.col("hit") * F.col("v")).over(w).alias("s"))
    cols = ["k", "pos", "name", "n", "s"]
    assert got.count() == df.count() * 3
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_catalogue_scan_computes_its_input_once_and_takes_known_places(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = [(1, 1, ["x"]), (1, 2, ["z", "x"]), (1, 3, []), (2, 1, ["z"])]
    df = spark.createDataFrame(rows, "k bigint, pos int, items array<string>")
    df = df.mapInArrow(counted, df.schema)
    catalogue = F.array(*[F.struct(F.lit(f).alias("name")) for f in ("x", "y", "z")])

    def values(e):
        return {"n": F.array_contains("items", e["name"]).cast("bigint")}

    places = F.transform("items", lambda v: (F.array_position(F.array(*map(F.lit, "xyz")), v) - 1).cast("int"))
    got = scan.catalogue_scan(df, "k", "pos", 2, catalogue, values, places)
    found = {(r["k"], r["pos"], r["name"]): r["n"] for r in got.collect()}
    want = {(1, 1): (1, 0, 0), (1, 2): (2, 0, 1), (1, 3): (2, 0, 1), (2, 1): (0, 0, 1)}
    assert found == {(*at, name): n for at, sums in want.items() for name, n in zip("xyz", sums)}
    assert computed.value == len(rows)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_running_arrays_add_only_the_entries_a_row_has(spark, block):
    rows = [(1, 1, [0], 4.0), (1, 2, [0, 2], 4.45), (1, 3, [], 1.0), (1, 4, [2], 0.5), (2, 1, [1], 3.0)]
    df = spark.createDataFrame(rows, "k bigint, pos int, has array<int>, v double")
    cells = F.transform("has", lambda i: F.struct(i.alias("i"), F.lit(1).alias("n"), F.col("v").alias("s")))
    got = scan.running_arrays(df, "k", "pos", block, 3, cells, {"mean": ("s", "n")})
    assert sorted((r["k"], r["pos"], r["n"], r["mean"]) for r in got.collect()) == [
        (1, 1, [1, 0, 0], [4.0, None, None]),
        (1, 2, [2, 0, 1], [4.23, None, 4.45]),  # 4.225, rounded half-up
        (1, 3, [2, 0, 1], [4.23, None, 4.45]),
        (1, 4, [2, 0, 2], [4.23, None, 2.48]),  # 2.475
        (2, 1, [0, 1, 0], [None, 3.0, None]),
    ]


def test_feature_maps_take_their_places_from_a_constant(spark):
    df = spark.createDataFrame([([1.0, None, 3.0],), (None,)], "v array<double>")
    words, genres = profiles.feature_maps("v", ["x", "y"], ["Drama"])
    named = df.select(words.alias("words"), genres.alias("genres"))
    assert [tuple(r) for r in named.collect()] == [({"x": 1.0, "y": None}, {"Drama": 3.0}), (None, None)]
    plan = named._jdf.queryExecution().optimizedPlan().toString()
    assert "map_from_arrays" not in plan  # it would make and check the map again for every row


def test_sessions_split_on_gaps_over_the_threshold(spark):
    base = T(2001, 3, 4, 23, 50)
    rows = [
        (1, 10, 4.0, base),
        (1, 11, None, base + dt.timedelta(seconds=60)),  # null rating: counted, not averaged
        (1, 12, 2.0, base + dt.timedelta(seconds=60 + 600)),  # exactly at the gap: same session
        (1, 12, 2.0, base + dt.timedelta(seconds=60 + 600)),  # exact repeat: one event
        (1, 13, 5.0, base + dt.timedelta(seconds=60 + 600 + 601)),  # one second over: new session
        (2, 10, 3.0, base),
    ]
    df = spark.createDataFrame(rows, RATINGS)
    got = {(r["userId"], r["session"]): r for r in C.rating_sessions(df, gap_seconds=600).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (2, 1)]
    first = got[(1, 1)]
    assert first["n_ratings"] == 3 and first["duration_seconds"] == 660 and first["mean_rating"] == 3.0
    assert got[(1, 2)]["n_ratings"] == 1 and got[(1, 2)]["duration_seconds"] == 0
    assert got[(2, 1)]["mean_rating"] == 3.0


def test_global_numbering_matches_one_sorted_window(spark):
    from pyspark.sql import Window

    # most rows share one instant, told apart by the descending tie-breaks
    hot = [(T(2001, 1, 1), u, m) for u in range(40) for m in range(5)]
    rest = [(T(2000 + i % 5, 1 + i % 12, 1 + i % 28), 100 + i, i % 7) for i in range(60)]
    df = spark.createDataFrame(hot + rest, "t timestamp_ntz, u bigint, m bigint")
    order = [F.col("t").asc(), F.col("u").desc(), F.col("m").desc()]
    got = scan.global_numbering(df, order, "position")
    want = df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    assert scan.global_numbering(df.limit(0), order, "position").count() == 0


def test_never_met_feature_is_null_not_error(spark):
    df = spark.createDataFrame([(0.0, 0)], "s double, n long")
    assert df.select(F.round(F.try_divide("s", "n"), 2).alias("x")).collect()[0]["x"] is None


@pytest.mark.parametrize("partitions", ["1", "3", "37"])
def test_scans_do_not_depend_on_the_partition_count(spark, partitions):
    from pyspark.sql import Window

    rows = [(T(2001, 1, 1), u, u % 4) for u in range(200)] + [(T(2000, 1 + i % 12, 1), 500 + i, i % 3) for i in range(50)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, u bigint, m bigint").repartition(5)
    order = [F.col("t").asc(), F.col("u").desc()]
    want = sorted(df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint")).collect())
    items = spark.createDataFrame(
        [(k, i, ["x"] if i % 2 else [], 1.0) for k in (1, 2) for i in range(1, 40)],
        "k bigint, pos int, items array<string>, v double",
    )
    catalogue = F.array(F.struct(F.lit("x").alias("name")), F.struct(F.lit("y").alias("name")))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = sorted(scan.global_numbering(df, order, "position").select(*df.columns, "position").collect())
        cells = scan.catalogue_scan(
            items, "k", "pos", 5, catalogue, lambda e: {"n": F.array_contains("items", e["name"]).cast("bigint")}
        )
        last = {(r["k"], r["name"]): r["n"] for r in cells.filter(F.col("pos") == 39).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == want
    assert last == {(1, "x"): 20, (2, "x"): 20, (1, "y"): 0, (2, "y"): 0}


def test_movie_with_equal_relevances_keeps_all_tags(spark):
    scores = spark.range(500).selectExpr("1L AS movieId", "id AS tagId", "0.1D AS relevance")
    tags = spark.range(500).selectExpr("id AS tagId", "string(id) AS tag")
    assert R.genome_relevance(scores, tags).count() == 500


def test_shape_lists_every_column_of_an_empty_table(spark):
    from cinechrono.operators.shape import table_shape

    rows = [(1, None), (1, None), (2, "x")]
    full = spark.createDataFrame(rows, "a int, b string")
    assert sorted(tuple(r) for r in table_shape("t", full).collect()) == [
        ("t", "a", "int", 3, 2, 0, 2),
        ("t", "b", "string", 3, 2, 2, 1),
    ]
    assert sorted(tuple(r) for r in table_shape("t", full.where("a > 9")).collect()) == [
        ("t", "a", "int", 0, 0, 0, 0),
        ("t", "b", "string", 0, 0, 0, 0),
    ]
