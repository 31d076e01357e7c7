"""Removal of long byte strings that occur more than once in a corpus.

Repeated strings are found with suffix arrays built by induced sorting and the
common prefixes of neighbouring suffixes.  The corpus is sharded by content: the
windows of a text are dealt out by their anchor (see ``passages``), so equal
windows always meet in one shard and each shard's array stands on its own.
Blocks that are equal as a whole enter an array once; their number already says
that they are repeated.

A window is repeated when its bytes also start anywhere else, in the same text
or another.  Every byte that such a window covers is removed; matches never
cross texts and are judged on the input, not on what is left.

Defined cases: a null text is empty; a text shorter than the window loses
nothing; rows without an id lose nothing and are no source; rows that repeat an
id count as further occurrences.  What remains may be cut inside a character, so
it is returned as binary.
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
from cinechrono.llm.suffixarray import repeated_starts
from cinechrono.llm.textarrays import BYTE_VALUES, RollingHash, anchor_blocks, covered, signed, text_slices
from cinechrono.session import RunStore

WINDOW_BYTES = 400
GRAM_BYTES = 64
SHARD_BYTES = 1 << 20
#: Ends each piece in a shard: no UTF-8 text has this byte, so no match crosses it.
END = b"\xff"
#: Blocks of one anchor that a shard takes together; windows of anchors with
#: more different blocks are counted by their hash instead.
MAX_RIVALS = 1024


def _block_bytes(texts: DataFrame, contested: DataFrame, window: int) -> DataFrame:
    """(anchor, doc_id, start, piece): the bytes that contested blocks cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                text, ranges = flat_ranges(batch.column("ranges"), part.first_row, len(part))
                first, last = field(ranges, "start"), field(ranges, "end")
                raw, base = part.data.tobytes(), part.offsets[text]
                stop = np.minimum(base + last + window, part.offsets[text + 1])
                pieces = [raw[i:j] + END for i, j in zip((base + first).tolist(), stop.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        ranges.field("anchor"),
                        batch.column("doc_id").take(pa.array(text + part.first_row)),
                        pa.array(first),
                        pa.array(pieces, pa.binary()),
                    ],
                    names=["anchor", "doc_id", "start", "piece"],
                )

    chosen = with_ranges(texts, contested, "anchor").where("ranges is not null")
    return chosen.mapInArrow(run, f"anchor bigint, doc_id {id_type(texts)}, start int, piece binary")


def _sorted_shards(pieces: DataFrame, window: int) -> DataFrame:
    """(doc_id, start, end) of repeated windows, by one suffix array per shard.

    Pieces arrive ordered by anchor; a shard ends at the first change of anchor
    after ``SHARD_BYTES``."""

    def search(shard: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(shard).combine_chunks()
        column = rows.column("piece").combine_chunks()
        part = next(text_slices(column, 1 << 62))
        found = repeated_starts(part.data, window)
        room = np.repeat(part.offsets[1:], np.diff(part.offsets)) - np.arange(len(part.data))
        at = np.flatnonzero(found & (room > window))
        row = np.searchsorted(part.offsets, at, side="right") - 1
        cut = np.ones(len(at), dtype=bool)
        cut[1:] = (np.diff(at) != 1) | (np.diff(row) != 0)
        head = np.flatnonzero(cut)
        tail = np.append(head[1:], len(at))[: len(head)] - 1
        shift = np.asarray(rows.column("start")).astype(np.int64) - part.offsets[:-1]
        ids = rows.column("doc_id").combine_chunks().take(pa.array(row[head]))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array((at[head] + shift[row[head]]).astype(np.int32)), pa.array((at[tail] + window + shift[row[head]]).astype(np.int32))],
            names=["doc_id", "start", "end"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, last = [], 0, None
        for batch in batches:
            anchors = np.asarray(batch.column("anchor"))
            begin = 0
            for stop in [*(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(), len(anchors)]:
                if size >= SHARD_BYTES and anchors[begin] != last:
                    yield search(shard)
                    shard, size = [], 0
                if stop > begin:
                    shard.append(group := batch.slice(begin, stop - begin))
                    size += group.column("piece").nbytes
                    begin, last = stop, anchors[stop - 1]
        if shard:
            yield search(shard)

    placed = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return placed.mapInArrow(run, f"doc_id {id_type(pieces)}, start int, end int")


def _counted_windows(pieces: DataFrame, window: int) -> DataFrame:
    """The same for anchors with very many different blocks: windows are counted
    by their hash, with counts combined before the shuffle, so none is too large."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("piece")):
                rolling = RollingHash(BYTE_VALUES[part.data])
                room = np.repeat(part.offsets[1:], np.diff(part.offsets)) - np.arange(len(part.data))
                at = np.flatnonzero(room > window)
                row = np.searchsorted(part.offsets, at, side="right") - 1
                start = np.asarray(batch.column("start"))[row + part.first_row] + at - part.offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [
                        signed(rolling.spans(at, at + window)),
                        batch.column("doc_id").take(pa.array(row + part.first_row)),
                        pa.array(start.astype(np.int32)),
                    ],
                    names=["content", "doc_id", "start"],
                )

    windows = pieces.mapInArrow(run, f"content bigint, doc_id {id_type(pieces)}, start int")
    often = windows.groupBy("content").agg(F.count("*").alias("n")).where("n > 1").select("content")
    return windows.join(often, "content").select("doc_id", "start", (F.col("start") + window).alias("end"))


def repeated_byte_ranges(store: RunStore, texts: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """(doc_id, start, end): byte ranges that also occur elsewhere."""

    def blocks_of(part):
        rolling = RollingHash(BYTE_VALUES[part.data])
        return anchor_blocks(rolling, part.offsets, window, min(GRAM_BYTES, window)), part.offsets

    recurring = recurring_blocks(store, block_rows(texts, blocks_of))
    kinds = distinct_blocks(store, recurring)
    copies = recurring.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"])
    whole = copies.select("doc_id", F.col("first").alias("start"), (F.col("last") + window).alias("end"))

    contested = kinds.where("rivals is not null").select(
        F.col("holder.doc_id").alias("doc_id"),
        F.col("holder.first").alias("start"),
        F.col("holder.last").alias("end"),
        "anchor",
        "rivals",
    )
    few = _block_bytes(texts, contested.where(F.col("rivals") <= MAX_RIVALS), window)
    many = _block_bytes(texts, contested.where(F.col("rivals") > MAX_RIVALS), window)
    return whole.union(_sorted_shards(few, window)).union(_counted_windows(store.write(many, "hot_pieces"), window))


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_BYTES
) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text's remaining bytes."""
    texts = keyed_texts(docs, id_col, text_col)
    store = RunStore(docs.sparkSession)
    ranges = store.write(repeated_byte_ranges(store, texts, window), "ranges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                text, found = flat_ranges(batch.column("ranges"), part.first_row, len(part))
                base, stop = part.offsets[text], part.offsets[text + 1]
                start, end = (np.minimum(field(found, name) + base, stop) for name in ("start", "end"))
                gone = covered(len(part.data), start, end)
                opens = gone.copy()
                inner = part.offsets[(part.offsets > 0) & (part.offsets < len(gone))]
                opens[1:] &= ~gone[:-1]
                opens[inner] = gone[inner]
                removed, spans = (np.concatenate(([0], np.cumsum(x)))[part.offsets] for x in (gone, opens))
                left = part.data[~gone].tobytes()
                ends = (part.offsets - removed).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first_row, len(part)),
                        pa.array(np.diff(part.offsets)),
                        pa.array(np.diff(removed)),
                        pa.array(np.diff(spans)),
                        pa.array([left[i:j] for i, j in zip(ends[:-1], ends[1:])], pa.binary()),
                    ],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    schema = f"doc_id {id_type(texts)}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return with_ranges(texts, ranges).mapInArrow(run, schema)


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Digest per document of what stays after removing byte strings of 400 bytes
    that occur elsewhere: one row per row of ``documents``."""
    result = remove_repeated_bytes(read_corpus(spark, folder))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
