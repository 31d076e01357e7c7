"""Relevance, join and text jobs against their reference SQL on sf0.01."""

from __future__ import annotations

import pytest

from cinechrono import jobs
from cinechrono.operators import enrichment as E
from cinechrono.operators import relevance as R
from cinechrono.operators import words as W
from tests.support import assert_same_rows, duck

CASES = {
    "genome_relevance": R.GENOME_RELEVANCE_SQL,
    "movie_mean_relevance": R.MOVIE_MEAN_RELEVANCE_SQL,
    "genome_tags_left": R.GENOME_TAGS_LEFT_SQL,
    "tag_relevance_join": R.TAG_RELEVANCE_JOIN_SQL,
    "relevance_fill": R.RELEVANCE_FILL_SQL,
    "tag_rating_join": E.TAG_RATING_JOIN_SQL,
    "tag_movie_join": E.TAG_MOVIE_JOIN_SQL,
    "watch_time": E.WATCH_TIME_SQL,
    "tags_ordered": E.TAGS_ORDERED_SQL,
    "tag_enrichment": E.TAG_ENRICHMENT_SQL,
    "tokenize": W.TOKENIZE_SQL,
    "lemmatize": W.LEMMATIZE_SQL,
    "remove_stop_words": W.REMOVE_STOP_WORDS_SQL,
    "clean_text": W.CLEAN_TEXT_SQL,
    "split_genres": W.SPLIT_GENRES_SQL,
    "word_counts": W.WORD_COUNTS_SQL,
    "top_words": W.TOP_WORDS_SQL,
    "vocabulary": W.VOCABULARY_SQL,
    "genome_vocabulary": W.GENOME_VOCABULARY_SQL,
    "threshold_sweep": W.THRESHOLD_SWEEP_SQL,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, con, CASES[name])
