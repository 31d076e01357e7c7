"""Where long passages recur in a corpus: candidates that both passage removers share.

Every window of a text is represented by its anchor, the gram with the least
hash in it; neighbouring windows with the same anchor form a block.  One row per
block goes through Spark instead of one per window.  Equal windows have equal
anchors, so

* a block whose anchor occurs once in the corpus holds no repeated window;
* blocks equal as a whole repeat all their windows, and one of them can stand
  for the rest, however many copies there are;
* only different blocks with the same anchor (the edges of a repeated passage)
  have to be compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinechrono.llm.textarrays import Blocks, TextSlice, signed, text_slices
from cinechrono.session import RunStore


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id and text alone, under fixed names, so no other column can clash."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def id_type(texts: DataFrame) -> str:
    return texts.schema["doc_id"].dataType.simpleString()


def block_rows(texts: DataFrame, blocks_of: Callable[[TextSlice], tuple[Blocks, np.ndarray]]) -> DataFrame:
    """One row per block: (doc_id, anchor, content, first, last), places counted
    from the text's begin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                blocks, offsets = blocks_of(part)
                base = offsets[blocks.text]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(blocks.text + part.first_row)),
                        signed(blocks.anchor),
                        signed(blocks.content),
                        pa.array((blocks.first - base).astype(np.int32)),
                        pa.array((blocks.last - base).astype(np.int32)),
                    ],
                    names=["doc_id", "anchor", "content", "first", "last"],
                )

    schema = f"doc_id {id_type(texts)}, anchor bigint, content bigint, first int, last int"
    return texts.where("doc_id is not null").mapInArrow(run, schema)


def recurring_blocks(store: RunStore, blocks: DataFrame) -> DataFrame:
    """The blocks whose anchor occurs at least twice, written once.

    The count combines before its shuffle and the join leaves hot anchors to
    adaptive execution, so one passage in very many texts is no hot task."""
    blocks = store.write(blocks, "blocks")
    often = blocks.groupBy("anchor").agg(F.count("*").alias("n_anchor")).where("n_anchor > 1")
    return store.write(blocks.join(often.select("anchor"), "anchor"), "recurring")


def distinct_blocks(store: RunStore, recurring: DataFrame) -> DataFrame:
    """One row per distinct block: its first holder and number of occurrences;
    ``rivals`` counts the distinct blocks with the same anchor."""
    kinds = store.write(
        recurring.groupBy("anchor", "content").agg(
            F.min(F.struct("doc_id", "first", "last")).alias("holder"), F.count("*").alias("n")
        ),
        "kinds",
    )
    rivals = kinds.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    return kinds.join(rivals, "anchor", "left")


def with_ranges(texts: DataFrame, ranges: DataFrame, *extra: str) -> DataFrame:
    """Each text with the list of its (start, end) ranges, null for none."""
    lists = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", *extra)).alias("ranges"))
    return texts.join(lists.hint("shuffle_hash"), "doc_id", "left")


def flat_ranges(column: pa.Array, row: int, rows: int) -> tuple[np.ndarray, pa.StructArray]:
    """Ranges of consecutive rows, and for each range the row it belongs to."""
    part = column.slice(row, rows)
    lengths = np.asarray(part.value_lengths().fill_null(0))
    return np.repeat(np.arange(rows), lengths), part.flatten()


def field(ranges: pa.StructArray, name: str) -> np.ndarray:
    return np.asarray(ranges.field(name))
