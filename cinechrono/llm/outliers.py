"""Quality rules: texts whose statistics stray from their language and source.

Four counts describe a text: characters in words, symbols, repeated lines and
words in repeated three-word windows.  After fixed rules for very short or
repetitive texts, transformed counts are judged by Mahalanobis distance from
robust estimates per language and source: the minimum covariance determinant,
found by concentration steps that keep the closer half of a group and estimate
its mean and covariance again.  Outliers cannot shift what they are judged by.

Defined cases: null and blank texts have no words and fail the fixed rules; null
languages and sources form groups of their own; groups of fewer than ``LEAST``
texts reject none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinechrono.llm.corpus import read_corpus
from cinechrono.llm.sqltexts import bind, grams, words
from cinechrono.session import RunStore

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
STEPS = 3
LEAST = 20
#: Median and far quantile (one in a million) of the squared distance of normal
#: data in four dimensions.
MEDIAN, FAR = 3.357, 33.38
#: Spread that every statistic is granted, however alike a group's texts are.
FLOORS = (0.05, 0.25, 0.25, 0.25)
DIMS = len(FLOORS)


def _repeated_words(hashes: Column) -> Column:
    """Words covered by three-word windows that occur at least twice."""

    def count(g: Column) -> Column:
        def company(ordered: Column) -> Column:
            def twice(x: Column, i: Column) -> Column:
                same = [F.coalesce(F.get(ordered, i + j)["g"] == x["g"], F.lit(False)) for j in (-1, 1)]
                return same[0] | same[1]

            at = F.transform(F.filter(ordered, twice), lambda x: x["i"])
            return bind(at, lambda p: F.size(F.array_union(F.array_union(p, F.transform(p, lambda i: i + 1)), F.transform(p, lambda i: i + 2))))

        placed = F.transform(g, lambda x, i: F.struct(x.alias("g"), i.alias("i")))
        return F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(bind(F.array_sort(placed), company))

    return bind(hashes, lambda h: bind(grams(h, 3), count))


def text_statistics(text: Column) -> list[Column]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    of_words = bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(F.transform(w, lambda x: F.xxhash64(x))).cast("long").alias("n_repeat_words"),
        ),
    )
    return [
        of_words.alias("of_words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ]


def _distance(x: list[Column], mean: list[Column], cov: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance, by elimination on the covariance matrix."""
    rows = [[cov[min(i, j), max(i, j)] for j in range(DIMS)] + [x[i] - mean[i]] for i in range(DIMS)]

    def step(rest: list[list[Column]]) -> Column:
        head = rest[0]
        left = [[row[j] - row[0] * head[j] / head[0] for j in range(1, len(row))] for row in rest[1:]]
        own = head[-1] * head[-1] / head[0]
        if not left:
            return own
        packed = F.struct(own.alias("own"), *[F.struct(*[c.alias(f"c{j}") for j, c in enumerate(row)]).alias(f"r{i}") for i, row in enumerate(left)])
        return bind(packed, lambda p: p["own"] + step([[p[f"r{i}"][f"c{j}"] for j in range(len(row))] for i, row in enumerate(left)]))

    return step(rows)


def outlier_distances(store: RunStore, vectors: DataFrame, groups: list[str]) -> DataFrame:
    """``vectors`` (columns x0..x3 and the groups') with ``distance``, scaled so
    that a group's median is that of normal data; null in small groups."""
    x = [F.col(f"x{i}") for i in range(DIMS)]
    pairs = [(i, j) for i in range(DIMS) for j in range(i, DIMS)]
    key = F.xxhash64(*[F.struct(F.col(g).isNull(), F.col(g)) for g in groups])
    vectors = store.write(vectors.withColumn("group_key", key), "vectors")
    middle = vectors.groupBy("group_key").agg(*[F.percentile_approx(c, 0.5).alias(f"m{i}") for i, c in enumerate(x)])
    strayed = vectors.join(middle, "group_key").select("group_key", *[F.abs(c - F.col(f"m{i}")).alias(f"d{i}") for i, c in enumerate(x)])
    spread = strayed.groupBy("group_key").agg(*[F.percentile_approx(f"d{i}", 0.5).alias(f"s{i}") for i in range(DIMS)])
    start = [((F.lit(1.4826) * F.col(f"s{i}")) ** 2 + FLOORS[i] ** 2 if i == j else F.lit(0.0)).alias(f"v{i}{j}") for i, j in pairs]
    estimate = store.write(middle.join(spread, "group_key").select("group_key", *[f"m{i}" for i in range(DIMS)], *start), "estimate_0")

    def measured(estimate: DataFrame) -> tuple[DataFrame, DataFrame]:
        away = _distance(x, [F.col(f"m{i}") for i in range(DIMS)], {(i, j): F.col(f"v{i}{j}") for i, j in pairs})
        far = vectors.join(estimate, "group_key").select(vectors["*"], away.alias("distance"))
        return far, far.groupBy("group_key").agg(F.percentile_approx("distance", 0.5).alias("half"), F.count("*").alias("n"))

    for step in range(1, STEPS + 1):
        far, halves = measured(estimate)
        near = far.join(halves, "group_key").where("distance <= half")
        sums = near.groupBy("group_key").agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(x)], *[F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i, j in pairs])
        floors = [(F.col(f"c{i}{j}") + (FLOORS[i] ** 2 if i == j else 0.0)).alias(f"v{i}{j}") for i, j in pairs]
        estimate = store.write(sums.select("group_key", *[f"m{i}" for i in range(DIMS)], *floors), f"estimate_{step}")
    far, halves = measured(estimate)
    # The floors already widen the spread of very even groups: never scale it down.
    scale = F.greatest(F.col("half") / MEDIAN, F.lit(1.0))
    return far.join(halves, "group_key").withColumn("distance", F.when(F.col("n") >= LEAST, F.col("distance") / scale)).drop("group_key", "half", "n")


def judged_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, distance, kept) per row."""
    named = [F.col(g).cast("string").alias(f"group_{i}") for i, g in enumerate(groups)]
    store = RunStore(docs.sparkSession)
    # Written before use: the optimiser would repeat the counting in every rule.
    counts = store.write(docs.select(F.col(id_col).alias("doc_id"), *named, *text_statistics(F.col(text_col))), "counts")
    counts = counts.select("doc_id", *[f"group_{i}" for i in range(len(groups))], "of_words.*", "n_symbols", "n_dup_lines")
    n = F.greatest("n_words", F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    x = [F.log((F.col("word_chars") + 1) / n), F.log1p(100 * F.col("n_symbols") / n), F.log1p(100 * F.col("n_dup_lines") / n), F.log1p(10 * F.col("n_repeat_words") / n)]
    counts = counts.withColumn("base_failed", failed).withColumns({f"x{i}": c for i, c in enumerate(x)})
    far = outlier_distances(store, counts, [f"group_{i}" for i in range(len(groups))])
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FAR)
    return far.withColumn("kept", kept).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every text of ``documents``."""
    return judged_texts(read_corpus(spark, folder)).drop("distance")
