"""Words of tags: cleaning, counting, vocabulary pruning and surviving words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinechrono.functions.text import (
    clean_tokens,
    drop_stop_words,
    join_words,
    lemmatise,
    normalise,
    split_words,
    string_array,
)
from cinechrono.operators.lookup import bounded_pairs, bounded_rows, bounded_values

# Lemma and stop-word lists are inlined into the cleaning expression.  They are
# fixed lists of a language's words; this bound, above any such list, guards the
# driver against a table that is none.
MAX_TEXT_RULES = 5_000_000


@dataclass(frozen=True)
class TextRules:
    """Lemma lookup and stop words used by the cleaning steps."""

    lemmas: dict[str, str]
    stop_words: tuple[str, ...]

    @classmethod
    def load(cls, lemmas: DataFrame, stop_words: DataFrame) -> "TextRules":
        pairs = bounded_pairs(lemmas, "word", "lemma", MAX_TEXT_RULES)
        stops = bounded_values(stop_words, "word", MAX_TEXT_RULES)
        return cls(pairs, tuple(sorted(set(stops))))

    def tokens(self, text: Column) -> Column:
        return clean_tokens(text, self.lemmas, self.stop_words)


def tokenize(tags: DataFrame) -> DataFrame:
    rows = tags.dropDuplicates()
    return rows.select(
        "userId", "movieId", "timestamp", "tag", split_words(normalise(F.col("tag"))).alias("tokens")
    )


def lemmatize(tags: DataFrame, rules: TextRules) -> DataFrame:
    rows = tags.dropDuplicates()
    lemmas = lemmatise(split_words(normalise(F.col("tag"))), rules.lemmas)
    return rows.select("userId", "movieId", "timestamp", "tag", lemmas.alias("lemmas"))


def remove_stop_words(tags: DataFrame, rules: TextRules) -> DataFrame:
    rows = tags.dropDuplicates()
    words = drop_stop_words(lemmatise(split_words(normalise(F.col("tag"))), rules.lemmas), rules.stop_words)
    return rows.select("userId", "movieId", "timestamp", "tag", words.alias("words"))


def clean_text(tags: DataFrame, rules: TextRules) -> DataFrame:
    rows = tags.dropDuplicates().withColumn("tokens", rules.tokens(F.col("tag")))
    return rows.select("userId", "movieId", "timestamp", "tag", join_words(F.col("tokens")).alias("clean"), "tokens")


def count_words(rows: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Occurrences of each word over all rows (a word twice in a row counts
    twice), with its length in characters.  Counting is partial per input
    partition before the shuffle, so frequent words cost little."""
    return (
        rows.select(F.explode(tokens).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("length", F.length("word"))
    )


def vocabulary(counts: DataFrame, min_word_freq: int) -> DataFrame:
    """Words longer than one character seen strictly more than ``min_word_freq`` times."""
    return counts.filter((F.col("length") > 1) & (F.col("n") > F.lit(min_word_freq))).select("word", "n")


def vocabulary_order() -> list[Column]:
    return [F.col("n").desc(), F.col("word").asc()]


def feature_words(vocab: DataFrame) -> list[str]:
    """All vocabulary words by descending count then word.

    They name the features of dense tables.  Each occurs more often than the
    threshold, so there are at most (words in all tags) / threshold of them."""
    return [r[0] for r in vocab.orderBy(*vocabulary_order()).select("word").collect()]


def vocabulary_list(vocab: DataFrame, max_words: int) -> list[str] | None:
    """Vocabulary words by descending count then word, if at most ``max_words``."""
    rows = bounded_rows(vocab.orderBy(*vocabulary_order()).select("word"), max_words)
    return None if rows is None else [r[0] for r in rows]


def keep_vocabulary(
    rows: DataFrame,
    tokens: str,
    vocab: DataFrame,
    words: list[str] | None,
) -> DataFrame:
    """Rows with at least one vocabulary word, with ``words`` (vocabulary words of
    the row, each once, by descending count then word) and ``num_words``.

    A vocabulary known to be small is inlined into the expression, so the
    filter runs inside the scan with no shuffle.  ``array_intersect`` keeps
    the order of its first argument and drops repeats, and refers to the token
    expression once (a lambda over the vocabulary would re-evaluate the whole
    cleaning per vocabulary word).  Otherwise the row's distinct tokens are
    joined to the vocabulary and regrouped by the row's columns (rows are
    distinct, so their columns identify them).
    """
    if words is not None:
        kept = rows.withColumn("words", F.array_intersect(string_array(words), F.col(tokens)))
        kept = kept.drop(tokens).filter(F.size("words") > 0)
        return kept.withColumn("num_words", F.size("words"))
    cols = [c for c in rows.columns if c != tokens]
    exploded = rows.select(*cols, F.explode(F.array_distinct(F.col(tokens))).alias("word"))
    matched = exploded.join(vocab.select("word", "n"), "word", "inner")
    grouped = matched.groupBy(*cols).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("k"), F.col("word")))).alias("__ws")
    )
    kept = grouped.withColumn("words", F.transform("__ws", lambda x: x["word"])).drop("__ws")
    return kept.withColumn("num_words", F.size("words"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words, ties by word.  Spark keeps only the top k per
    partition before the final single-partition sort (TakeOrderedAndProject)."""
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).alias("rank"), "word", "n")


def threshold_sweep(
    rows: DataFrame, counts: DataFrame, thresholds: Sequence[int], tokens: str = "tokens"
) -> DataFrame:
    """Rows keeping at least one word and vocabulary size per threshold.

    One pass: each row's highest frequency among its words longer than one
    character; a row survives a threshold when that frequency exceeds it.
    """
    ts = sorted(set(int(t) for t in thresholds))
    lowest = ts[0]
    candidates = counts.filter((F.col("length") > 1) & (F.col("n") > F.lit(lowest))).select("word", "n")
    cols = [c for c in rows.columns if c != tokens]
    best = (
        rows.select(*cols, F.explode(F.array_distinct(F.col(tokens))).alias("word"))
        .join(candidates, "word", "inner")
        .groupBy(*cols)
        .agg(F.max("n").alias("best"))
    )
    one = F.lit(0).alias("__one")
    kept = best.groupBy(one).agg(
        *[F.count(F.when(F.col("best") > F.lit(t), 1)).alias(f"k{i}") for i, t in enumerate(ts)]
    )
    sizes = candidates.groupBy(one).agg(
        *[F.count(F.when(F.col("n") > F.lit(t), 1)).alias(f"v{i}") for i, t in enumerate(ts)]
    )
    total = rows.groupBy(one).agg(F.count(F.lit(1)).alias("total_rows"))
    merged = total.join(kept, "__one", "left").join(sizes, "__one", "left").fillna(0)
    per_t = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).cast("bigint").alias("min_word_freq"),
                    F.col(f"v{i}").alias("n_words"),
                    F.col(f"k{i}").alias("kept_rows"),
                )
                for i, t in enumerate(ts)
            ]
        )
    )
    out = merged.select(per_t.alias("s"), "total_rows").select("s.*", "total_rows")
    return out.select(
        "min_word_freq",
        F.col("n_words").cast("bigint"),
        F.col("kept_rows").cast("bigint"),
        F.col("total_rows").cast("bigint"),
        F.round(F.try_divide(F.col("kept_rows"), F.col("total_rows")), 2).alias("kept_fraction"),
    )


def genome_vocabulary(genome_tags: DataFrame, rules: TextRules) -> DataFrame:
    rows = genome_tags.select(rules.tokens(F.col("tag")).alias("tokens"))
    return count_words(rows).filter(F.col("length") > 1).select("word", "n")


def split_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and distinct non-empty genre, with the 1-based place
    of its first occurrence in the pipe-separated string."""
    items = F.split(F.col("genres"), r"[|]")
    distinct = F.array_distinct(F.filter(items, lambda t: t != F.lit("")))
    return movies.select("movieId", items.alias("__items"), F.explode(distinct).alias("genre")).select(
        "movieId", "genre", F.array_position(F.col("__items"), F.col("genre")).cast("int").alias("position")
    )


# Reference SQL (DuckDB dialect) over the raw tables, compared by the tests.

NORMALISED_TAG_SQL = (
    r"lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(tag, 'nan'), "
    r"'[^\p{L}\p{N}_]', ' ', 'g'), '\s+[a-zA-Z]\s+', ' ', 'g'), '\s+', ' ', 'g'), '^b\s+', ''))"
)
TOKENS_SQL = f"list_filter(string_split({NORMALISED_TAG_SQL}, ' '), lambda t: t <> '')"
LEMMA_MAP_CTE = "lm AS (SELECT map(list(word), list(lemma)) AS m, (SELECT list(word) FROM stop_words) AS s FROM lemmas)"
CLEAN_TOKENS_SQL = (
    f"list_filter(list_transform({TOKENS_SQL}, lambda t: coalesce(lm.m[t], t)), "
    "lambda t: NOT list_contains(lm.s, t))"
)

TOKENIZE_SQL = f"""
SELECT userId, movieId, timestamp, tag, {TOKENS_SQL} AS tokens FROM (SELECT DISTINCT * FROM tags)
"""

LEMMATIZE_SQL = f"""
WITH {LEMMA_MAP_CTE}
SELECT userId, movieId, timestamp, tag, list_transform({TOKENS_SQL}, lambda t: coalesce(lm.m[t], t)) AS lemmas
FROM (SELECT DISTINCT * FROM tags), lm
"""

REMOVE_STOP_WORDS_SQL = f"""
WITH {LEMMA_MAP_CTE}
SELECT userId, movieId, timestamp, tag, {CLEAN_TOKENS_SQL} AS words
FROM (SELECT DISTINCT * FROM tags), lm
"""

CLEAN_TEXT_SQL = f"""
WITH {LEMMA_MAP_CTE}, c AS (SELECT userId, movieId, timestamp, tag, {CLEAN_TOKENS_SQL} AS tokens
                            FROM (SELECT DISTINCT * FROM tags), lm)
SELECT userId, movieId, timestamp, tag, array_to_string(tokens, ' ') AS clean, tokens FROM c
"""

SPLIT_GENRES_SQL = """
WITH m AS (SELECT movieId, string_split(genres, '|') AS items FROM movies WHERE genres IS NOT NULL)
SELECT movieId, g AS genre, CAST(list_position(items, g) AS INTEGER) AS position
FROM m, unnest(list_distinct(list_filter(items, lambda x: x <> ''))) AS u(g)
"""

ENRICHED_TOKENS_CTE = f"""{LEMMA_MAP_CTE},
er AS (SELECT DISTINCT t.userId, t.movieId, t.tag, t.timestamp AS tag_time, r.rating
       FROM (SELECT DISTINCT * FROM tags) t
       JOIN (SELECT DISTINCT userId, movieId, rating FROM ratings WHERE rating IS NOT NULL) r USING (userId, movieId)),
et AS (SELECT er.*, {CLEAN_TOKENS_SQL} AS tokens FROM er, lm),
wc AS (SELECT w AS word, count(*) AS n, CAST(length(w) AS INTEGER) AS length FROM et, unnest(tokens) AS u(w) GROUP BY w)"""

WORD_COUNTS_SQL = f"""
WITH {ENRICHED_TOKENS_CTE}
SELECT word, n, length FROM wc
"""

TOP_WORDS_SQL = f"""
WITH {ENRICHED_TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM wc QUALIFY rank <= 20
"""

VOCABULARY_SQL = f"""
WITH {ENRICHED_TOKENS_CTE}
SELECT word, n FROM wc WHERE length > 1 AND n > 2000
"""

GENOME_VOCABULARY_SQL = f"""
WITH {LEMMA_MAP_CTE},
gt AS (SELECT {CLEAN_TOKENS_SQL} AS tokens FROM genome_tags, lm)
SELECT w AS word, count(*) AS n FROM gt, unnest(tokens) AS u(w) WHERE length(w) > 1 GROUP BY w
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {ENRICHED_TOKENS_CTE},
best AS (SELECT et.userId, et.movieId, et.tag, et.tag_time, et.rating,
                max(CASE WHEN wc.length > 1 THEN wc.n END) AS b
         FROM et, unnest(et.tokens) AS u(w) JOIN wc ON wc.word = u.w GROUP BY ALL),
th AS (SELECT unnest([200, 500, 800, 2000]) AS t)
SELECT CAST(t AS BIGINT) AS min_word_freq,
       (SELECT count(*) FROM wc WHERE length > 1 AND n > t) AS n_words,
       (SELECT count(*) FROM best WHERE b > t) AS kept_rows,
       (SELECT count(*) FROM et) AS total_rows,
       round((SELECT count(*) FROM best WHERE b > t) / (SELECT count(*) FROM et), 2) AS kept_fraction
FROM th
"""
