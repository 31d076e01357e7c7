"""Lasting outputs, CSV input, dictionaries, and the jobs built on a published model.
Small tables here are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinechrono import jobs
from cinechrono.operators import relevance as R
from cinechrono.operators.words import TextRules, clean_text
from cinechrono.session import Published, RunStore
from tests.support import assert_same_rows, duck

THRESHOLD = 200


def _copies(spark, home: Published, name: str) -> list[int]:
    """Rows in each of the places of a name."""
    path = f"{home.root}/{name}"
    return sorted(spark.read.parquet(f"{path}/{place}").count() for place in sorted(os.listdir(path)) if len(place) == 1)


def test_a_new_copy_replaces_the_old_one(spark, tmp_path):
    home = Published(spark, "/some/tables", str(tmp_path))
    assert home.path("x") is None
    for n in (5, 7, 0, 3):
        assert home.publish(spark.range(n), "x").count() == n
        assert Published(spark, "/some/tables/", str(tmp_path)).read("x").count() == n
        assert sum(_copies(spark, home, "x")) == n
    home.publish(spark.range(4), "y/part=1")
    assert home.names() == ["x", "y/part=1"]
    assert Published(spark, "/other/tables", str(tmp_path)).names() == []
    with pytest.raises(LookupError):
        home.read("z")


def test_a_broken_run_leaves_the_earlier_copy(spark, tmp_path):
    home = Published(spark, "/some/tables", str(tmp_path))
    home.publish(spark.range(5), "x")
    breaks = spark.range(100, numPartitions=4).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id"))
    with pytest.raises(PySparkException):
        home.publish(breaks, "x")
    assert home.read("x").count() == 5
    home.publish(spark.range(6), "x")
    assert _copies(spark, home, "x") == [0, 6]


def test_a_run_removes_its_own_tables_only(spark, tmp_path):
    first, second = RunStore(spark, str(tmp_path)), RunStore(spark, str(tmp_path))
    first.write(spark.range(3), "t/x")
    kept = second.write(spark.range(4), "t/x")
    first.remove()
    assert not os.path.exists(first.path("t/x"))
    assert kept.count() == 4


@pytest.mark.parametrize(("job", "name"), [(jobs.ingest_ratings, "ratings_clean"), (jobs.training_table, "training_table/min_word_freq=2000")])
def test_running_a_job_twice_leaves_one_copy(spark, sf001, job, name):
    job(spark, sf001)
    n = job(spark, sf001).count()
    home = Published(spark, sf001)
    assert home.read(name).count() == n
    assert sum(_copies(spark, home, name)) == n


def test_published_datasets(spark, sf001):
    got = {(r.name, r.min_word_freq): r.n_rows for r in jobs.published_datasets(spark, sf001, [THRESHOLD, THRESHOLD]).collect()}
    assert len(got) == 7
    assert got["training_table", THRESHOLD] == got["model_matrix", THRESHOLD] > 0
    for name in ("tag_words", "user_profile", "movie_profile"):
        assert got[name, THRESHOLD] == getattr(jobs, name)(spark, sf001, min_word_freq=THRESHOLD).count()
    again = jobs.published_datasets(spark, sf001, [THRESHOLD])
    assert {(r.name, r.min_word_freq): r.n_rows for r in again.collect()} == got


def test_long_dictionaries(spark):
    lemmas = spark.range(30_000).select(F.concat(F.lit("w"), "id").alias("word"), F.concat(F.lit("base"), F.col("id") % 100).alias("lemma"))
    stops = spark.range(20_000).select(F.concat(F.lit("s"), "id").alias("word"))
    rules = TextRules.load(lemmas, stops)
    tags = spark.createDataFrame([("w29999 s1 w1 ww s19999 s20000 base7",)], "tag string")
    tags = tags.select(F.lit(1).alias("userId"), F.lit(1).alias("movieId"), F.lit(None).alias("timestamp"), "tag")
    assert clean_text(tags, rules).first()["tokens"] == ["base99", "base1", "ww", "s20000", "base7"]


def test_word_relevance_over_time(spark, sf001):
    got = jobs.word_relevance_over_time(spark, sf001)
    assert_same_rows(got, duck(sf001), R.WORD_RELEVANCE_OVER_TIME_SQL)
