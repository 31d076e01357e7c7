"""Toxicity by class-conditional Kneser-Ney language models.

One model learns toxic texts, one ordinary texts.  A text's score compares its
log-likelihoods under both, normalised by length, through a logistic curve
fitted on labelled texts that neither model saw.  A word counts by the number of
different words before it, so neither set phrases nor copies of a text add
anything.  Each class discounts these counts and backs off to words that begin
alike (inflected and compound forms), then to both classes together: of a rare expression unlike any other a class
knows nothing of its own, so both models give it the same share.  Counts up to
the discount go to the next level as a whole: they may be chance, and the models
stay small.

The models are fitted on a bounded sample of the labelled texts, chosen by a hash
of the text: of each class the same number of bytes, ``SAMPLE_BYTES`` or two thirds
of the smaller class, and ``CURVE_ROWS`` texts for the curve.  So most texts of a
much larger class aren't counted.  Scoring reads every whole text.

Defined cases: null and blank texts count as no evidence (difference 0);
rows with a null label or text are left out of learning;
labels without a document, and documents without a label, are too; a repeated id
counts once for each of its rows; if a class has no labelled
text, every score is 0.5 less a hair when toxic ones lack, 1 when others lack.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinechrono.llm.corpus import read_corpus
from cinechrono.llm.textarrays import FOLDED_VALUES, RollingHash, TextSlice, mix, signed, text_slices, words_of
from cinechrono.session import RunStore

SAMPLE_BYTES = 24 << 20
CURVE_ROWS = 20_000
#: Most chosen ids, 20 bytes each, that are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
DISCOUNT = 2
#: Share of a toxic text's words that the toxic model accounts for; the rest are
#: as in ordinary texts.  So ordinary words hardly excuse a few toxic ones.
TOXIC_SHARE = 0.05
#: Bytes of a word that rare forms share with commoner ones.
OPENING_BYTES = 5
CLASSES = ("ordinary", "toxic")


@dataclass
class Sequence:
    """Per word of a slice: its hash, the word before it (0 where a text begins)
    and its opening; and the number of words per text."""

    word: np.ndarray
    before: np.ndarray
    opening: np.ndarray
    counts: np.ndarray


def _sequence(part: TextSlice) -> Sequence:
    words = words_of(part, fold_case=True)
    begins = words.offsets[:-1][words.offsets[:-1] < len(words.hash)]
    before = np.zeros_like(words.hash)
    before[1:] = words.hash[:-1]
    before[begins] = 0
    opening = RollingHash(FOLDED_VALUES[part.data]).spans(words.start, np.minimum(words.start + OPENING_BYTES, words.end))
    return Sequence(words.hash, before, opening, np.diff(words.offsets))


def word_counts(samples: DataFrame) -> DataFrame:
    """(word, opening, ordinary, toxic): after how many different words each class
    has a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column("toxic")).astype(np.int64)
            for part in text_slices(batch.column("text")):
                seen = _sequence(part)
                label = np.repeat(toxic[part.first_row : part.first_row + len(part)], seen.counts)
                columns = [*map(signed, (seen.before, seen.word, seen.opening)), pa.array(1 - label), pa.array(label)]
                yield pa.RecordBatch.from_arrays(columns, names=["before", "word", "opening", *CLASSES])

    rows = samples.mapInArrow(run, "before bigint, word bigint, opening bigint, ordinary bigint, toxic bigint")
    pairs = rows.groupBy("before", "word", "opening").agg(*[F.max(c).alias(c) for c in CLASSES])
    return pairs.groupBy("word", "opening").agg(*[F.sum(c).alias(c) for c in CLASSES])


@dataclass
class Table:
    """Values per class for hashed keys, with a default for all others."""

    keys: np.ndarray
    values: np.ndarray
    default: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: list[float]) -> Table:
        order = np.argsort(keys)
        return cls(keys[order], values[order].astype(np.float64), np.array(default, dtype=np.float64))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        out = np.broadcast_to(self.default, (len(keys), 2)).copy()
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = self.keys[at] == keys
            out[found] = self.values[at[found]]
        return out


@dataclass
class ClassModels:
    """Both classes' discounted words, what they leave to the openings, and these."""

    words: Table
    rest: np.ndarray
    openings: Table

    def evidence(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood ratio (toxic to ordinary) and number of words per text."""
        seen = _sequence(part)
        share = self.words[seen.word] + self.rest * self.openings[seen.opening]
        gain = np.log1p(TOXIC_SHARE * (share[:, 1] / share[:, 0] - 1))
        ratio = np.concatenate(([0.0], np.cumsum(gain)))
        ends = np.cumsum(seen.counts)
        return ratio[ends] - ratio[ends - seen.counts], seen.counts


def _fetch(df: DataFrame, key: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed keys and a matrix of counts from a table bounded by the sample."""
    table = df.toArrow()
    values = [table.column(c).to_numpy().astype(np.float64) for c in table.column_names if c != key]
    return np.ascontiguousarray(table.column(key).to_numpy()).view(np.uint64), np.stack(values, axis=1)


def fit_models(store: RunStore, samples: DataFrame) -> ClassModels:
    """Count the words of a bounded sample (text, toxic 0/1) and keep what exceeds
    the discount."""
    counts = store.write(word_counts(samples), "word_counts")
    spared = [F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(c) for c in CLASSES]
    above = " or ".join(f"{c} > {DISCOUNT}" for c in CLASSES)
    word, often = _fetch(counts.where(above).select("word", *CLASSES), "word")
    sums = counts.agg(*[F.sum(c).alias(c) for c in CLASSES]).first()
    size = np.maximum(np.array([x or 0 for x in sums], dtype=np.float64), 1)
    spare = np.maximum(np.array([x or 0 for x in counts.agg(*spared).first()], dtype=np.float64), 1)

    alike = counts.groupBy("opening").agg(*spared, F.count("*").alias("forms"))
    opening, forms = _fetch(alike.where(above), "opening")
    # What an opening has beyond the discount is the class's own; the discount is
    # shared in equal measure.  Its forms get equal parts.
    own = (np.maximum(forms[:, :2] - DISCOUNT, 0) + 1) / spare / forms[:, 2:]
    return ClassModels(
        Table.of(word, np.maximum(often - DISCOUNT, 0) / size, [0, 0]),
        spare / size,
        Table.of(opening, own, list(1 / spare)),
    )


def features(ratio: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Evidence per word, and per square root of words: its chance spread."""
    n = np.maximum(counts, 1)
    return np.stack([np.ones(len(n)), ratio / n, ratio / np.sqrt(n)], axis=1)


def fit_curve(x: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps with a slight pull towards zero."""
    pull = np.diag([1e-6, 1e-4, 1e-4])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - pull @ weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + pull
        change = np.linalg.solve(bend, slope)
        weights = weights + change * min(1.0, 5 / np.abs(x @ change).max(initial=1e-9))
    return weights


def _scored(texts: DataFrame, models: ClassModels, weights: np.ndarray | None, carried: str) -> DataFrame:
    """``row`` and, with a curve, its score, else the evidence."""
    sent = texts.sparkSession.sparkContext.broadcast((models, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, weights = sent.value
        for batch in batches:
            for part in text_slices(batch.column("text")):
                ratio, counts = models.evidence(part)
                row = batch.column("row").slice(part.first_row, len(part))
                if weights is not None:
                    ratio = 1 / (1 + np.exp(-np.clip(features(ratio, counts) @ weights, -30, 30)))
                yield pa.RecordBatch.from_arrays([row, pa.array(ratio), pa.array(counts)], names=["row", "score", "n_words"])

    return texts.mapInArrow(run, f"row {carried}, score double, n_words bigint")


def _sample(store: RunStore, docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> DataFrame | None:
    """(text, toxic, draw) of the labelled texts to learn from, written once; null if
    one class has none.  Draws below 2,000,000 teach the models, the others set the curve.

    What is joined with the labels is each text's hash and length alone.  Only the
    texts chosen from these are then fetched, and no text is shuffled for it."""
    text = F.col(text_col).cast("string")
    known = docs.where(text.isNotNull()).select(
        F.col(id_col).alias("id"), F.pmod(F.xxhash64(text), F.lit(3_000_000)).alias("draw"), F.octet_length(text).alias("size")
    )
    labels = labels.where("toxic is not null").select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    known = store.write(known.join(labels, "id"), "labelled")
    sizes = {r.toxic: r for r in known.groupBy("toxic").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    if not sizes.get(0) or not sizes.get(1):
        return None
    size = min(SAMPLE_BYTES, *(1 + r.size * 2 // 3 for r in sizes.values()))
    bound = F.when(F.col("toxic") == 1, F.lit(int(3e6 * size / max(1, sizes[1].size)))).otherwise(F.lit(int(3e6 * size / max(1, sizes[0].size))))
    part = min(1.0, 3 * CURVE_ROWS / (sizes[0].n + sizes[1].n))
    teaches = (F.col("draw") < 2_000_000) & (F.col("draw") < bound)
    chosen = store.write(known.where(teaches | (F.col("draw") >= 3_000_000 - int(1e6 * part))).select("id", "toxic", "draw"), "chosen")
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).where("text is not null")
    return store.write(texts.join(chosen, "id").select("text", "toxic", "draw"), "sample")


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, the chance (0 to 1) that the text is
    toxic, learnt from the texts whose ids ``labels`` marks (toxic 0/1)."""
    store = RunStore(docs.sparkSession)
    others = [c for c in docs.columns if c != "toxicity"]
    sample = _sample(store, docs, labels, id_col, text_col)
    if sample is None:
        no_toxic = labels.where("toxic = 1").join(docs.where(F.col(text_col).isNotNull()).select(id_col), id_col).isEmpty()
        return docs.select(*others).withColumn("toxicity", F.lit(0.499 if no_toxic else 1.0))
    models = fit_models(store, sample.where("draw < 2000000"))
    seen = _scored(sample.where("draw >= 2000000").select(F.col("toxic").alias("row"), "text"), models, None, "int").toArrow()
    toxic, ratio, counts = (np.asarray(seen.column(c)).astype(np.float64) for c in ("row", "score", "n_words"))
    weights = fit_curve(features(ratio, counts), toxic)
    packed = docs.select(F.struct(*others).alias("row"), F.col(text_col).cast("string").alias("text"))
    scored = _scored(packed, models, weights, packed.schema["row"].dataType.simpleString())
    return scored.select("row.*", F.col("score").alias("toxicity"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learnt from four fifths of the
    labelled rows; ``held_out`` marks the fifth that serves to judge it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_corpus(spark, folder, "labels").where(~held_out)
    scored = toxicity_scores(read_corpus(spark, folder).select("doc_id", "text"), labels)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
