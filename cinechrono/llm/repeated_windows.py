"""Removal of word passages that an earlier document already has, by level-wise doubling.

Windows are first compared at half the wanted length, at content-chosen anchors;
only windows around a half-length anchor that recurs are extended to twice that
length and compared again.  Texts that share nothing leave after the first level.

A window counts as repeated when its word sequence also starts in a document
with a smaller id.  Every word that such a window covers is removed; windows are
judged on the input, not on what is left.

Defined cases: a null or blank text has no words; a text shorter than the window
loses nothing; copies of a text within one document do not count; rows without
an id keep all words and are no source; rows that repeat an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinechrono.llm.corpus import read_corpus
from cinechrono.llm.passages import (
    block_rows,
    distinct_blocks,
    field,
    flat_ranges,
    id_type,
    keyed_texts,
    recurring_blocks,
    with_ranges,
)
from cinechrono.llm.textarrays import RollingHash, anchor_blocks, covered, signed, text_slices, words_of
from cinechrono.session import RunStore

WINDOW_WORDS = 50


def _extended_windows(texts: DataFrame, contested: DataFrame, window: int) -> DataFrame:
    """(hash, doc_id, start) of each full-length window of the contested blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = words_of(part)
                text, ranges = flat_ranges(batch.column("ranges"), part.first_row, len(part))
                first, last = field(ranges, "start").astype(np.int64), field(ranges, "end").astype(np.int64)
                counts = last - first + 1
                text = np.repeat(text, counts)
                start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)
                at = start + words.offsets[text]
                fits = at + window <= words.offsets[text + 1]
                text, start, at = text[fits], start[fits], at[fits]
                yield pa.RecordBatch.from_arrays(
                    [
                        signed(RollingHash(words.hash).spans(at, at + window)),
                        batch.column("doc_id").take(pa.array(text + part.first_row)),
                        pa.array(start.astype(np.int32)),
                    ],
                    names=["content", "doc_id", "start"],
                )

    chosen = with_ranges(texts, contested).where("ranges is not null")
    return chosen.mapInArrow(run, f"content bigint, doc_id {id_type(texts)}, start int")


def repeated_word_ranges(store: RunStore, texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, start, end): word ranges that an earlier document already has."""

    def blocks_of(part):
        words = words_of(part)
        return anchor_blocks(RollingHash(words.hash), words.offsets, window, (window + 1) // 2), words.offsets

    recurring = recurring_blocks(store, block_rows(texts, blocks_of))
    kinds = distinct_blocks(store, recurring)
    earlier = kinds.where("n > 1").select("anchor", "content", F.col("holder.doc_id").alias("source_id"))
    whole = recurring.join(earlier, ["anchor", "content"]).where("source_id < doc_id")
    whole = whole.select("doc_id", F.col("first").alias("start"), (F.col("last") + window).alias("end"))

    # A document can hold such a block more than once; each place is compared.
    contested = kinds.where("rivals is not null").select("anchor", "content", "holder.doc_id")
    contested = recurring.join(contested, ["anchor", "content", "doc_id"])
    contested = contested.select("doc_id", F.col("first").alias("start"), F.col("last").alias("end"))
    windows = store.write(_extended_windows(texts, contested, window), "windows")
    holders = windows.groupBy("content").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
    holders = holders.where("source_id < last_id").select("content", "source_id")
    edges = windows.join(holders, "content").where("source_id < doc_id")
    return whole.union(edges.select("doc_id", "start", (F.col("start") + window).alias("end")))


def remove_repeated_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text): each text without the words that
    an earlier document's window covers, the rest joined by single blanks."""
    texts = keyed_texts(docs, id_col, text_col)
    ranges = repeated_word_ranges(RunStore(docs.sparkSession), texts, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = words_of(part)
                text, found = flat_ranges(batch.column("ranges"), part.first_row, len(part))
                base, stop = words.offsets[text], words.offsets[text + 1]
                start, end = (np.minimum(field(found, name) + base, stop) for name in ("start", "end"))
                gone = covered(len(words.start), start, end)
                raw, kept = part.data.tobytes(), []
                for a, b in zip(words.offsets[:-1], words.offsets[1:]):
                    keep = np.flatnonzero(~gone[a:b]) + a
                    kept.append(b" ".join(raw[i:j] for i, j in zip(words.start[keep].tolist(), words.end[keep].tolist())))
                total = np.concatenate(([0], np.cumsum(gone)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first_row, len(part)),
                        pa.array(np.diff(words.offsets)),
                        pa.array(np.diff(total[words.offsets])),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_text"],
                )

    schema = f"doc_id {id_type(texts)}, n_words bigint, n_removed bigint, kept_text string"
    return with_ranges(texts, ranges).mapInArrow(run, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest per document of what stays after removing passages of 50 words that
    an earlier document has: one row per row of ``documents``."""
    result = remove_repeated_words(read_corpus(spark, folder))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
