"""Documents with nearly the same word shingles, by a parity-sketch join.

A document's shingles are hashed to bits and combined by exclusive or, so two
sketches differ in at most as many bits as the two sets differ in shingles.  The
similarity asked for bounds that difference by the sizes.  Within a band of
sizes a sketch has one segment more than the largest difference allowed; then at
least one segment is equal in both (the pigeonhole rule), and, going round, one
of these is followed by segments with no more than one difference in the first,
two in the first two, and so on.  Documents are joined on equal segments; a
segment with hardly any bit set also brings its neighbour along, less one bit at
most, and the join compares the segments that follow, so that sets do not meet by
chance.  Whole sketches, then the texts themselves, decide on each candidate.

Equal sets are one node.  Candidates already connected through others are not
compared again: a first round links each set to the closest of two sets drawn by
hash from each of its segments' lists, a second one decides on every pair of sets
that still lie in different components.

Defined cases: a text with fewer words than a shingle is one shingle of all its
words; null and blank texts have no shingle and no link; rows without an id are
compared like others; rows that repeat an id count as one document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinechrono.llm.components import components
from cinechrono.llm.corpus import read_corpus
from cinechrono.llm.passages import id_type, keyed_texts
from cinechrono.llm.textarrays import RollingHash, TextSlice, mix, signed, text_slices, words_of
from cinechrono.session import RunStore

#: Sizes in a band differ by this factor at most.
BAND_GROWTH = 1.5
#: A segment with fewer bits set brings its neighbour along.
SPARSE_BITS = 2
#: So many following segments travel with a key, folded to so many bits each.
AHEAD, FOLD = 3, 21
#: Words of 64 bits in the short sketch that the last join compares.
BRIEF = 8
#: A task compares so many sets of one segment's list with the whole list.
LIST_SHARE = 1024


@dataclass(frozen=True)
class Similarity:
    """Sets are linked when 100 * common >= percent * union."""

    percent: int = 80
    words: int = 5

    def largest_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Shingles in which two linked sets with this total size may differ."""
        return sizes * (100 - self.percent) // (100 + self.percent)


def bands(largest: int) -> np.ndarray:
    """Least size of each band up to one beyond ``largest``."""
    out = [1]
    while out[-1] <= largest:
        out.append(max(out[-1] + 1, int(out[-1] * BAND_GROWTH)))
    return np.array([*out, max(out[-1] + 1, int(out[-1] * BAND_GROWTH))])


def shingle_sets(part: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a slice, ordered by text, and each one's text."""
    words = words_of(part, fold_case=True)
    n = len(words.start)
    counts = np.diff(words.offsets)
    text = np.repeat(np.arange(len(part)), counts)
    at = np.arange(n)
    room = words.offsets[1:][text] - at
    at = np.flatnonzero((room >= width) | (at == words.offsets[:-1][text]))
    text = text[at]
    hashes = RollingHash(words.hash).spans(at, np.minimum(at + width, words.offsets[1:][text]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[fresh], text[fresh]


def _set_ids(hashes: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and identity of each text's set; equal sets have equal identities."""
    sizes = np.bincount(text, minlength=texts)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64, out=total[1:])
    ends = np.cumsum(sizes)
    return sizes, mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64))


def set_profiles(texts: DataFrame, similar: Similarity) -> DataFrame:
    """(doc_id, n_shingles, set_id) per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                sizes, ids = _set_ids(*shingle_sets(part, similar.words), len(part))
                columns = [batch.column("doc_id").slice(part.first_row, len(part)), pa.array(sizes), signed(ids)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_id"])

    return texts.mapInArrow(run, f"doc_id {id_type(texts)}, n_shingles bigint, set_id bigint")


def following_segments(bits: np.ndarray, begin: np.ndarray, count: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The ``AHEAD`` segments after each one, folded to ``FOLD`` bits each, in one
    number; nothing where the sketch has no further segment."""
    out = np.zeros(len(bits), dtype=np.uint64)
    for step in range(1, AHEAD + 1):
        word = np.where(count > step, bits[begin + (place + step) % np.maximum(count, 1)], np.uint64(0))
        folded = word ^ (word >> np.uint64(FOLD)) ^ (word >> np.uint64(2 * FOLD)) ^ (word >> np.uint64(3 * FOLD))
        out |= (folded & np.uint64((1 << FOLD) - 1)) << np.uint64(FOLD * (step - 1))
    return out


def may_link(ahead_a: Column, ahead_b: Column) -> Column:
    """Whether the segments after an equal one differ as little as they must."""
    differs = ahead_a.bitwiseXOR(ahead_b)
    fits = [F.bit_count(differs.bitwiseAND(F.lit((1 << (FOLD * k)) - 1))) <= k for k in range(1, AHEAD + 1)]
    return reduce(and_, fits)


def segment_keys(
    hashes: np.ndarray, text: np.ndarray, sizes: np.ndarray, similar: Similarity
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join keys of each text's sketch segments, the text of each key, and the
    segments that follow."""
    lows = bands(int(sizes.max(initial=1)))
    own = np.searchsorted(lows, sizes, side="right") - 1
    keys, owners, aheads = [], [], []
    for up in (0, 1):
        band = own + up
        segments = similar.largest_difference(2 * (lows[np.minimum(band + 1, len(lows) - 1)] - 1)) + 1
        # The larger set's band decides; sets that must be equal to be linked need no key.
        use = (sizes > 0) & (segments > 1) & ((up == 0) | (100 * sizes >= similar.percent * lows[band]))
        count = np.where(use, segments, 0)
        begin = np.cumsum(count) - count
        chosen = use[text]
        owner, h = text[chosen], hashes[chosen]
        slot = ((h >> np.uint64(32)) * segments[owner].astype(np.uint64)) >> np.uint64(32)
        bits = np.zeros(int(count.sum()), dtype=np.uint64)
        np.bitwise_xor.at(bits, begin[owner] + slot.astype(np.int64), np.uint64(1) << (h & np.uint64(63)))
        owner = np.repeat(np.arange(len(sizes)), count)
        place = np.arange(len(bits)) - begin[owner]
        after = begin[owner] + (place + 1) % np.maximum(count[owner], 1)
        ahead = following_segments(bits, begin[owner], count[owner], place)
        name = mix(bits + mix((band[owner].astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64) + np.uint64(1)))
        sparse = np.bitwise_count(bits) < SPARSE_BITS
        keys.append(name[~sparse])
        owners.append(owner[~sparse])
        aheads.append(ahead[~sparse])
        name, owner, ahead, rest = name[sparse], owner[sparse], ahead[sparse], bits[after[sparse]]
        beside = rest.copy()
        keys.append(mix(name ^ mix(beside + np.uint64(7))))
        owners.append(owner)
        aheads.append(ahead)
        while len(rest):
            more = rest != 0
            name, owner, ahead, rest, beside = name[more], owner[more], ahead[more], rest[more], beside[more]
            bit = rest & (~rest + np.uint64(1))
            keys.append(mix(name ^ mix((beside ^ bit) + np.uint64(7))))
            owners.append(owner)
            aheads.append(ahead)
            rest = rest ^ bit
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(aheads)


def _shared_segments(texts: DataFrame, similar: Similarity) -> DataFrame:
    """(key, set_id, ahead) of segments that at least two different sets have."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                hashes, text = shingle_sets(part, similar.words)
                sizes, ids = _set_ids(hashes, text, len(part))
                keys, owner, ahead = segment_keys(hashes, text, sizes, similar)
                yield pa.RecordBatch.from_arrays([signed(keys), signed(ids[owner]), signed(ahead)], names=names)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted.  The last row waits for the next batch; ``company``
        says whether a row before it has the same key."""
        held = np.zeros((3, 0), dtype=np.int64)
        company = False
        for batch in batches:
            rows = np.concatenate([held, np.stack([np.asarray(x) for x in batch.columns])], axis=1)
            fresh = np.ones(rows.shape[1], dtype=bool)
            fresh[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
            rows = rows[:, fresh]
            same = rows[0, 1:] == rows[0, :-1]
            keep = np.zeros(rows.shape[1], dtype=bool)
            keep[1:] |= same
            keep[:-1] |= same
            keep[0] |= company
            held, company = rows[:, -1:], bool(keep[-1])
            out = rows[:, :-1][:, keep[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], names=names)
        if company:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=names)

    names = ["key", "set_id", "ahead"]
    schema = "key bigint, set_id bigint, ahead bigint"
    placed = texts.mapInArrow(emit, schema).repartition("key").sortWithinPartitions("key", "set_id")
    return placed.mapInArrow(shared, schema)


def _sketches(texts: DataFrame, similar: Similarity) -> DataFrame:
    """(set_id, size, sketch, text, brief_0 ...): sketches of a power of two bits,
    at least one per shingle, which fold onto shorter ones by exclusive or, and
    sketches of ``BRIEF`` words for every size."""
    briefs = [f"brief_{i}" for i in range(BRIEF)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                hashes, text = shingle_sets(part, similar.words)
                sizes, ids = _set_ids(hashes, text, len(part))
                width = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
                begin = np.cumsum(width) - width
                bits = np.zeros(int(width.sum()), dtype=np.uint8)
                np.bitwise_xor.at(bits, begin[text] + (hashes.astype(np.int64) & (width[text] - 1)), 1)
                raw = np.packbits(bits).tobytes()
                sketches = [raw[i // 8 : (i + w) // 8] for i, w in zip(begin.tolist(), width.tolist())]
                brief = np.zeros((len(part), BRIEF), dtype=np.uint64)
                slot = (hashes >> np.uint64(6)) % np.uint64(BRIEF)
                np.bitwise_xor.at(brief, (text, slot.astype(np.int64)), np.uint64(1) << (hashes & np.uint64(63)))
                own_text = batch.column("text").slice(part.first_row, len(part))
                columns = [signed(ids), pa.array(sizes), pa.array(sketches, pa.binary()), own_text]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *[signed(np.ascontiguousarray(x)) for x in brief.T]], names=["set_id", "size", "sketch", "text", *briefs]
                )

    schema = "set_id bigint, size bigint, sketch binary, text string, "
    return texts.mapInArrow(run, schema + ", ".join(f"{x} bigint" for x in briefs))


def _sides(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Pairs (a, b) with the columns of both sides."""
    for side in "ab":
        named = table.select(F.col("set_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])
        pairs = pairs.join(named, side)
    return pairs


def _close_sketches(pairs: DataFrame, known: DataFrame, similar: Similarity) -> DataFrame:
    """(a, b, distance): pairs whose sketches allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("size_a")) + np.asarray(batch.column("size_b"))
            distance = np.zeros(len(sizes), dtype=np.int64)
            for i, both in enumerate(zip(batch.column("sketch_a"), batch.column("sketch_b"))):
                short, wide = sorted((np.frombuffer(x.as_py(), np.uint64) for x in both), key=len)
                while len(wide) > len(short):
                    wide = np.bitwise_xor.reduce(wide.reshape(-1, len(short)), axis=0)
                distance[i] = np.bitwise_count(short ^ wide).sum()
            near = pa.array(distance <= similar.largest_difference(sizes))
            rows = [batch.column("a"), batch.column("b"), pa.array(distance)]
            yield pa.RecordBatch.from_arrays([x.filter(near) for x in rows], names=["a", "b", "distance"])

    return _sides(pairs, known, "size", "sketch").mapInArrow(run, "a bigint, b bigint, distance bigint")


def _verified(pairs: DataFrame, known: DataFrame, similar: Similarity) -> DataFrame:
    """The pairs (a, b) whose texts are as similar as asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, dtype=bool)
            for i, both in enumerate(zip(batch.column("text_a"), batch.column("text_b"))):
                a, b = (shingle_sets(next(text_slices(pa.array([x.as_py()]))), similar.words)[0] for x in both)
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked[i] = 100 * common >= similar.percent * (len(a) + len(b) - common)
            rows = [batch.column(x).filter(pa.array(linked)) for x in "ab"]
            yield pa.RecordBatch.from_arrays(rows, names=["a", "b"])

    return _sides(pairs, known, "text").mapInArrow(run, "a bigint, b bigint")


def linked_sets(store: RunStore, texts: DataFrame, profiles: DataFrame, similar: Similarity) -> DataFrame:
    """(set_id, root): the component of each set that is linked to another."""
    shared = store.write(_shared_segments(texts, similar), "shared_segments")
    holders = profiles.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    holders = holders.join(shared.select("set_id").distinct(), "set_id").select("doc_id").distinct()
    # Repeated rows go while their ids are still together; a set that two texts of one
    # id share may stand twice, which only repeats links.
    held = texts.join(holders, "doc_id").dropDuplicates(["doc_id", "text"])
    known = store.write(_sketches(held, similar), "sketches")

    # Each list has leaders of its own, so that a large group's sets have many to choose from.
    drawn = F.struct(F.xxhash64("key", "set_id").alias("draw"), "set_id", "ahead")
    leaders = shared.groupBy("key").agg(F.array(F.min(drawn), F.max(drawn)).alias("leaders"))
    led = shared.join(leaders, "key").select(F.explode("leaders").alias("a"), F.col("set_id").alias("b"), "ahead")
    led = led.where((F.col("a.set_id") != F.col("b")) & may_link(F.col("a.ahead"), F.col("ahead")))
    led = _close_sketches(led.select("a.set_id", "b").toDF("a", "b").distinct(), known, similar)
    closest = F.min(F.struct("distance", "a")).alias("closest")
    led = led.groupBy("b", F.expr("a < b")).agg(closest).select(F.col("closest.a").alias("a"), "b")
    links = _verified(led, known, similar)
    roots = components(store, links, "linked_first")

    pairs = store.write(_undecided(shared, roots, known, similar), "undecided")
    more = _verified(_close_sketches(pairs, known, similar), known, similar)
    old = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    return components(store, old.union(more), "linked").select(F.col("node").alias("set_id"), "root")


def _undecided(shared: DataFrame, roots: DataFrame, known: DataFrame, similar: Similarity) -> DataFrame:
    """(a, b): sets of different components that share a segment and may be linked.

    In a segment's list, the sets outside its largest component meet all others.
    The join compares the segments that follow and short sketches, so pairs that
    agree in one segment by chance never become rows.  Long lists are dealt over several tasks."""
    weights = roots.groupBy("root").agg(F.count("*").alias("weight"))
    labelled = shared.join(roots.join(weights, "root").withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = labelled.select("key", "set_id", "ahead", F.coalesce("root", "set_id").alias("root"), F.coalesce("weight", F.lit(1)).alias("weight"))
    lists = labelled.groupBy("key").agg(
        F.max(F.struct("weight", "root"))["root"].alias("main"), F.min("root").alias("low"), F.max("root").alias("high"),
        F.ceil(F.count("*") / LIST_SHARE).alias("shares"),
    )
    briefs = [f"brief_{i}" for i in range(BRIEF)]
    listed = labelled.join(lists.where("low < high").select("key", "main", "shares"), "key")
    listed = listed.join(known.select("set_id", "size", *briefs), "set_id")
    columns = ["set_id", "root", "ahead", "size", *briefs]
    share = F.pmod(F.xxhash64("set_id"), F.col("shares"))
    some = listed.where("root <> main").select("key", share.alias("share"), *[F.col(c).alias(f"{c}_a") for c in columns])
    shares = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    every = listed.select("key", shares.alias("share"), *[F.col(c).alias(f"{c}_b") for c in columns])
    differs = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in briefs), F.lit(0))
    near = differs * (100 + similar.percent) <= (F.col("size_a") + F.col("size_b")) * (100 - similar.percent)
    pairs = some.join(every.hint("merge"), ["key", "share"])
    pairs = pairs.where((F.col("root_a") != F.col("root_b")) & may_link(F.col("ahead_a"), F.col("ahead_b")) & near)
    return pairs.select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct()


def similar_documents(docs: DataFrame, similar: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) per row; ``component_id`` is the least
    id that links of the asked similarity reach, the document's own included."""
    texts = keyed_texts(docs, id_col, text_col)
    store = RunStore(docs.sparkSession)
    profiles = store.write(set_profiles(texts, similar), "profiles")
    roots = linked_sets(store, texts, profiles.where("n_shingles > 0"), similar)
    grouped = profiles.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    joined = grouped.join(least, "root", "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", own.alias("component_id"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of ``documents`` linked by at least 85 % common 4-word shingles."""
    return similar_documents(read_corpus(spark, folder), Similarity(percent=85, words=4))
