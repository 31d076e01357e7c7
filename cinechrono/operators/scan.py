"""Ordered scans over keyed histories that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(time)`` puts each key's whole history
into one task.  One user (a bulk importer) or one blockbuster movie can hold a
large share of all rows, so that task would hold it too.  ``ordered_scan`` runs
the same computation in two levels, like a parallel prefix sum:

1. rows are hash-partitioned by ``(key, bucket)``, where ``bucket`` is a slice of
   the ordering (a day of time, a block of ordinals) that never decreases along
   the order; a window inside each slice gives local positions, local running
   sums and local previous rows;
2. a summary with one row per ``(key, bucket)`` (row count, slice sums, last
   row), aggregated from the input with partial aggregation, is scanned per
   key in bucket order to give each slice its offset and the row just before
   it, and is joined back on ``(key, bucket)``.

The large side is shuffled once; only the narrow summary is shuffled again.
Orders must be total on the rows (include enough tie-break columns), so that the
result does not depend on how ties happen to arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cinechrono.functions.timeops import floor_div
from cinechrono.session import RunStore

_BUCKET = "__bkt"


def _add(offset: Column, local: Column) -> Column:
    return F.when(offset.isNull(), local).when(local.isNull(), offset).otherwise(offset + local)


def _window(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    *,
    number: str | None = None,
    sums: Mapping[str, Column] | None = None,
    prev_sums: Mapping[str, str] | None = None,
    lags: Mapping[str, Column] | None = None,
    totals: Mapping[str, tuple[str, Column]] | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Per-key running computations in ``order``.

    order: sort expressions, total on the rows of a key; plain (ascending,
        nulls first) expressions when ``lags`` are asked, since the last row
        of a slice is then found by the largest value of ``struct(*order)``.
    number: name of a 1-based position column.
    sums: ``{name: value}`` running sums from the key's first row to this row.
    prev_sums: ``{name: sum name}`` that running sum at the previous row.
    lags: ``{name: value}`` value at the previous row (null on the first row).
    totals: ``{name: (fn, value)}`` whole-key aggregates, fn in count/sum/min/max.
    dedup: drop exact repeated rows first.

    The per-slice summary (row count, slice sums, last row) is an aggregate of
    the input itself, computed with partial aggregation before its shuffle,
    so it never waits for or repeats the sorted windows of the large side.
    """
    sums = dict(sums or {})
    prev_sums = dict(prev_sums or {})
    lags = dict(lags or {})
    totals = dict(totals or {})
    keys = list(keys)
    part = [*keys, _BUCKET]

    bucketed = df.withColumn(_BUCKET, bucket)
    if dedup:
        # de-duplicated before placement: partial aggregation collapses copies
        # inside each input partition, so a large group of copies never
        # reaches one task whole
        bucketed = bucketed.dropDuplicates()
    d = bucketed.repartition(*[F.col(c) for c in part])
    src = bucketed
    sources = {f"__sv_{n}": c for n, c in sums.items()}
    sources.update({f"__lv_{n}": c for n, c in lags.items()})
    sources.update({f"__tv_{n}": c for n, (_, c) in totals.items()})
    if sources:
        d = d.withColumns(sources)
        src = src.withColumns(sources)

    w = Window.partitionBy(*part).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = {"__ln": F.row_number().over(w)}
    for n in sums:
        local[f"__ls_{n}"] = F.sum(f"__sv_{n}").over(run)
    for n in lags:
        local[f"__ll_{n}"] = F.lag(f"__lv_{n}").over(w)
    d = d.withColumns(local)
    if prev_sums:
        d = d.withColumns({f"__lp_{n}": F.lag(f"__ls_{src_}").over(w) for n, src_ in prev_sums.items()})

    aggs = [F.count(F.lit(1)).alias("__bn")]
    aggs += [F.sum(f"__sv_{n}").alias(f"__bs_{n}") for n in sums]
    if lags:
        last = F.struct(*[F.col(f"__lv_{n}").alias(f"l_{n}") for n in lags])
        aggs.append(F.max_by(last, F.struct(*order)).alias("__blast"))
    partial = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
    for n, (fn, _) in totals.items():
        aggs.append(partial[fn](f"__tv_{n}").alias(f"__bt_{n}"))
    summary = src.groupBy(*part).agg(*aggs)

    ws = _window(keys).orderBy(_BUCKET)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    whole = _window(keys)
    offsets = {"__on": F.coalesce(F.sum("__bn").over(before), F.lit(0))}
    for n in sums:
        offsets[f"__os_{n}"] = F.sum(f"__bs_{n}").over(before)
    if lags:
        offsets["__oprev"] = F.lag("__blast").over(ws)
    combine = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
    for n, (fn, _) in totals.items():
        offsets[f"__ot_{n}"] = combine[fn](f"__bt_{n}").over(whole)
    summary = summary.select(*part, *[c.alias(n) for n, c in offsets.items()])

    out = d.join(summary, part, "inner")
    res: dict[str, Column] = {}
    if number:
        res[number] = (F.col("__on") + F.col("__ln")).cast("int")
    for n in sums:
        res[n] = _add(F.col(f"__os_{n}"), F.col(f"__ls_{n}"))
    for n, src_ in prev_sums.items():
        res[n] = F.when(F.col("__ln") == 1, F.col(f"__os_{src_}")).otherwise(
            _add(F.col(f"__os_{src_}"), F.col(f"__lp_{n}"))
        )
    for n in lags:
        res[n] = F.when(F.col("__ln") == 1, F.col("__oprev")[f"l_{n}"]).otherwise(F.col(f"__ll_{n}"))
    for n in totals:
        res[n] = F.col(f"__ot_{n}")
    out = out.withColumns(res)
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def _totals_before(cells: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """For each (key, slice) after the first, the key's sums per entry over all earlier slices."""
    later = cells.where(F.col(_BUCKET) > 0).select(key, _BUCKET).distinct()
    several = cells.join(later.select(key).distinct(), key, "left_semi")
    met = several.select(key, _BUCKET, F.explode("__cells").alias("c")).select(key, _BUCKET, "c.*")
    per_slice = met.groupBy(key, _BUCKET, "i").agg(*[F.sum(n).alias(n) for n in names])
    # an entry's sums also pass through slices that don't have it
    through = per_slice.select(key, "i").distinct().join(later, key)
    steps = per_slice.unionByName(through, allowMissingColumns=True).groupBy(key, _BUCKET, "i").agg(*[F.sum(n).alias(n) for n in names])
    before = Window.partitionBy(key, "i").orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = steps.select(key, _BUCKET, "i", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n) for n in names])
    return starts.groupBy(key, _BUCKET).agg(F.collect_list(F.struct("i", *names)).alias("__cells"))


def running_arrays(
    df: DataFrame,
    key: str,
    position: str,
    block: int,
    size: int,
    cells: Column,
    means: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """The rows of ``df``, each with arrays over a catalogue of ``size`` entries: the
    sums per entry over the key's rows so far, in ``position`` order.

    position: 1-based, unique position of the row within its key.
    block: positions per slice; a slice is the unit of placement.
    cells: the entries that the row adds to, each at most once, as an array of structs:
        ``i``, the entry's place in the catalogue, and non-null numbers.  The sums
        of each number are returned under its name.
    means: ``{name: (sum, count)}`` the running mean instead of that sum, rounded
        half-up to two places, null before the first.

    Only the entries that a row has are sorted, shuffled and added; the other sums are
    copied from the row before.  A slice after a key's first starts with one more row
    that holds the sums before it.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    means = dict(means or {})
    placed = df.withColumns({_BUCKET: floor_div(F.col(position).cast("bigint"), block), "__cells": cells})
    placed = placed.where(F.col(key).isNotNull())
    numbers = {f.name: f.dataType for f in placed.schema["__cells"].dataType.elementType.fields if f.name != "i"}
    starts = _totals_before(placed.select(key, _BUCKET, "__cells"), key, list(numbers))
    starts = starts.withColumn("__cells", F.col("__cells").cast(placed.schema["__cells"].dataType))
    ordered = (
        placed.unionByName(starts, allowMissingColumns=True)
        .repartition(parts, F.col(key), F.col(_BUCKET))
        .sortWithinPartitions(key, _BUCKET, F.col(position).asc_nulls_first())
    )
    columns = df.columns
    kinds = {n: np.dtype({"int": "i4", "bigint": "i8"}.get(t.simpleString(), "f8")) for n, t in numbers.items()}
    averaged = {total for total, _ in means.values()}
    sums = [n for n in numbers if n not in averaged]
    rows_at_once = max(1, 1_000_000 // max(1, size))

    def rounded(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
        # a mean such as 4.225 may lie just below the half in binary, so halves have a tolerance
        hundredths = totals / np.maximum(counts, 1) * 100
        return np.copysign(np.floor(np.abs(hundredths) + (0.5 + 1e-9)), hundredths) / 100

    def arrays_of(values: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
        ends = np.arange(len(values) + 1, dtype="i4") * size
        flat = pa.array(values.ravel(), mask=None if missing is None else missing.ravel())
        return pa.ListArray.from_arrays(pa.array(ends), flat)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = {n: np.zeros(size, kind) for n, kind in kinds.items()}
        current = None
        for whole in batches:
            for start in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(start, rows_at_once)
                slices = list(zip(batch[key].to_pylist(), batch[_BUCKET].to_pylist()))
                ends = batch["__cells"].offsets.to_numpy()
                entries = batch["__cells"].values
                places = entries.field("i").to_numpy(zero_copy_only=False)
                added = {n: entries.field(n).to_numpy(zero_copy_only=False) for n in kinds}
                found = {n: np.empty((len(slices), size), kind) for n, kind in kinds.items()}
                for row, at in enumerate(slices):
                    if at != current:
                        current = at
                        for total in state.values():
                            total[:] = 0
                    own = slice(ends[row], ends[row + 1])
                    for n, total in state.items():
                        total[places[own]] += added[n][own]
                        found[n][row] = total
                rows = batch[position].is_valid()
                kept = rows.to_numpy(zero_copy_only=False)
                if not kept.all():
                    batch, found = batch.filter(rows), {n: values[kept] for n, values in found.items()}
                arrays = [batch[c] for c in columns] + [arrays_of(found[n]) for n in sums]
                for total, count in means.values():
                    arrays.append(arrays_of(rounded(found[total], found[count]), found[count] == 0))
                yield pa.RecordBatch.from_arrays(arrays, names=[*columns, *sums, *means])

    fields = [StructField(n, ArrayType(numbers[n])) for n in sums] + [StructField(n, ArrayType(DoubleType())) for n in means]
    return ordered.mapInArrow(run, StructType([*df.schema.fields, *fields]))


def catalogue_scan(
    df: DataFrame,
    key: str,
    position: str,
    block: int,
    catalogue: Column,
    values: Callable[[Column], Mapping[str, Column]],
    places: Column | None = None,
) -> DataFrame:
    """One row per input row and catalogue entry, with per-(key, entry) running
    sums over the key's rows in ``position`` order (see ``running_arrays``).

    catalogue: an ``array<struct>`` literal, such as the feature list of a
        dense profile; each element's fields become output columns.
    values: for a catalogue element, ``{name: value}`` non-null values whose
        running sums are returned under ``name``.
    places: the catalogue's places, from 0 on, where a row can have values other than
        zero, as an array without repeats; without it, all are tried for every row.

    The output is the catalogue size times larger than the input, so it is
    made last and never shuffled.  The input is written once, as it is read several times.
    """
    # the value names only; the expressions built on this placeholder are never evaluated
    names = list(values(F.col("__probe")).keys())

    def cell(e: Column, i: Column) -> Column:
        return F.struct(i.alias("i"), *[v.alias(n) for n, v in values(e).items()])

    cells = F.transform(catalogue, cell) if places is None else F.transform(places, lambda i: cell(F.get(catalogue, i), i))
    used = F.filter(cells, lambda c: reduce(Column.__or__, [c[n] != 0 for n in names]))
    size = df.sparkSession.range(1).select(F.size(catalogue)).first()[0]
    rows = RunStore(df.sparkSession).write(df.withColumn("__used", used), "catalogue_scan")
    sums = running_arrays(rows, key, position, block, size, F.col("__used"))
    grid = F.explode(F.arrays_zip(catalogue.alias("e"), *names)).alias("__c")
    return sums.select(*df.columns, grid).select(*df.columns, "__c.e.*", *[F.col("__c")[n].alias(n) for n in names])


def global_numbering(df: DataFrame, order: Sequence[Column], number: str) -> DataFrame:
    """Rows numbered 1..n in ``order`` over the whole table (order total on the rows).

    Rows are range-partitioned on the whole order, with bounds sampled from
    the data, so a time slice that holds a large share of the rows is split
    between tasks; each range is sorted in place.  A row's position in its
    range and the range's index come from ``monotonically_increasing_id``
    (index in the upper bits, position in the lower 33), and each range is
    offset by the row counts of the ranges before it.  The offsets table has
    one row per range, a bound known in advance, so it is broadcast.

    Range bounds are sampled from the input, whose row order after a shuffle
    is not fixed, so two evaluations could draw different ranges.  The ranged
    rows are therefore checkpointed once (to the session's checkpoint folder)
    and both the counts and the positions are read from that copy.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ided = ranged.withColumn("__m", F.monotonically_increasing_id()).withColumns(
        {"__p": F.shiftright(F.col("__m"), 33), "__l": F.col("__m").bitwiseAND(F.lit((1 << 33) - 1))}
    )
    ided = ided.checkpoint(eager=True)
    counts = ided.groupBy("__p").agg(F.count(F.lit(1)).alias("__k"))
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__p", F.coalesce(F.sum("__k").over(before), F.lit(0)).alias("__o"))
    out = ided.join(F.broadcast(offsets), "__p", "inner")
    out = out.withColumn(number, (F.col("__o") + F.col("__l") + 1).cast("bigint"))
    return out.drop("__m", "__p", "__l", "__o")


def first_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, number: str
) -> DataFrame:
    """The first ``n`` rows of every key in ``order``, numbered 1..n.

    The filter on ``row_number`` lets Spark keep only the top ``n`` rows per key
    in each input partition before the shuffle (a partial window group limit),
    so a huge key sends at most ``n`` rows per partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(number, F.row_number().over(w)).filter(F.col(number) <= n)
