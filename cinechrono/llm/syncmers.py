"""Document fingerprints from closed syncmers.

A run of ``SPAN`` words is chosen when the least hash among its words lies at
either edge.  The choice looks at the run alone, so the same passage gives the
same anchors in any surroundings; two runs in five are chosen on average.  The
fingerprint is every anchor with its place.  Likeness is the share of common
anchors, however long the texts are; ``shared_passages`` matches their places and
tells where two texts agree.  ``digest`` shortens a fingerprint to a fixed length.

Defined cases: a text in which no run is chosen, a very short one, is one run; null and blank
texts have an empty fingerprint, alike to each other (1) and to nothing else (0);
equal texts have equal fingerprints; a document without an id has no next one, and
documents that share an id follow each other in the order of a hash of their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinechrono.llm.corpus import read_corpus
from cinechrono.llm.sqltexts import bind, positions, words

SPAN = 5
#: Words between two anchors of one passage; edits and repeated phrases leave gaps.
GAP = 20
#: Anchor hashes in a digest.
DIGEST = 64
#: Documents that one task keeps in order at a time, and how finely ids are cut.
RUN_ROWS = 2_000
MAX_RUNS = 10_000
#: Ids that are sampled to place each cut.
CUT_SAMPLE = 50


def anchors(text: Column) -> Column:
    """(place, length, hash) of each chosen run of words, in text order."""

    def chosen(h: Column) -> Column:
        def run(i: Column) -> Column:
            inside = [F.get(h, i + j) for j in range(SPAN)]
            edge = F.least(inside[0], inside[-1]) <= F.least(*inside)
            return F.when(edge, F.struct(i.alias("place"), F.lit(SPAN).alias("length"), F.xxhash64(*inside).alias("hash")))

        short = F.array(F.struct(F.lit(0).alias("place"), F.size(h).alias("length"), F.xxhash64(h).alias("hash")))
        runs = F.transform(positions(F.size(h) - (SPAN - 1)), run)
        found = F.filter(runs, lambda x: x.isNotNull())
        return bind(found, lambda x: F.when((F.size(x) == 0) & (F.size(h) > 0), short).otherwise(x))

    return bind(F.transform(words(text), lambda w: F.xxhash64(w)), chosen)


def hashes(found: Column) -> Column:
    """The distinct hashes of anchors."""
    return F.array_distinct(F.transform(found, lambda x: x["hash"]))


def digest(found: Column) -> Column:
    """The least anchor hashes as text: short, and alike for similar texts."""
    least = F.slice(F.sort_array(hashes(found)), 1, DIGEST)
    return F.lower(F.array_join(F.transform(least, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of common hashes in all hashes of two texts, 0 to 1."""

    def share(common: Column) -> Column:
        every = F.size(a) + F.size(b) - common
        return F.when(every == 0, F.lit(1.0)).otherwise(common / every)

    return bind(F.size(F.array_intersect(a, b)), share)


def shared_passages(a: Column, b: Column) -> Column:
    """(place, other_place, length) in words of each passage that two texts share.

    Common anchors that lie equally far apart in both texts, with gaps of ``GAP``
    words at most, are one passage.  An anchor that stands several times in a text
    is matched at one of its places."""

    def marked(found: Column, side: int) -> Column:
        return F.transform(found, lambda x: F.struct(x["hash"].alias("hash"), F.lit(side).alias("side"), x["place"].alias("place"), x["length"].alias("length")))

    def met(x: Column) -> Column:
        def pair(i: Column) -> Column:
            one, two = F.get(x, i), F.get(x, i + 1)
            both = (one["hash"] == two["hash"]) & (one["side"] < two["side"])
            return F.when(both, F.struct((two["place"] - one["place"]).alias("shift"), one["place"].alias("place"), one["length"].alias("length")))

        return F.sort_array(F.filter(F.transform(positions(F.size(x) - 1), pair), lambda p: p.isNotNull()))

    def joined(one: Column, two: Column) -> Column:
        near = two["place"] - one["place"] - one["length"] <= GAP
        return F.coalesce((one["shift"] == two["shift"]) & near, F.lit(False))

    def passages(x: Column) -> Column:
        begins = F.filter(x, lambda p, i: ~joined(F.get(x, i - 1), p))
        ends = F.filter(x, lambda p, i: ~joined(p, F.get(x, i + 1)))
        return bind(ends, lambda last: F.transform(begins, lambda p, i: between(p, F.get(last, i))))

    def between(first: Column, last: Column) -> Column:
        length = last["place"] + last["length"] - first["place"]
        return F.struct(first["place"].alias("place"), (first["place"] + first["shift"]).alias("other_place"), length.alias("length"))

    return bind(bind(F.sort_array(F.concat(marked(a, 0), marked(b, 1))), met), passages)


def _cuts(docs: DataFrame, id_col: str) -> list:
    """Ids that cut the table into runs of about ``RUN_ROWS`` rows, from a sample of ids."""
    rows = docs.count()
    runs = min(MAX_RUNS, rows // RUN_ROWS + 1)
    if runs == 1:
        return []
    picked = F.pmod(F.xxhash64(id_col), F.lit(max(1, rows // (runs * CUT_SAMPLE)))) == 0
    ids = sorted(r[0] for r in docs.where(F.col(id_col).isNotNull() & picked).select(id_col).distinct().collect())
    return sorted({ids[len(ids) * i // runs] for i in range(1, runs)}) if ids else []


def with_next(docs: DataFrame, id_col: str, value: Column) -> DataFrame:
    """``docs`` with ``next``: ``value`` of the document with the next larger id,
    of the first for the last, null for documents without an id.

    Ids are cut into runs at sampled bounds, so no task orders the whole table;
    the first value of each run goes to the run before it."""
    cuts = _cuts(docs, id_col)
    width = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[i : i + width] for i in range(0, len(cuts), width)]
    run = F.lit(0)
    if groups:
        firsts = F.array(*[F.lit(g[0]) for g in groups])
        nested = F.array(*[F.array(*[F.lit(x) for x in g]) for g in groups])
        group = F.size(F.filter(firsts, lambda x: x <= F.col(id_col)))
        within = bind(group, lambda g: (g - 1) * width + F.size(F.filter(F.get(nested, g - 1), lambda x: x <= F.col(id_col))))
        run = F.when(F.col(id_col) < F.lit(cuts[0]), 0).otherwise(within)
    # Rows without an id have no order; their runs are negative and only spread them.
    apart = -1 - F.pmod(F.xxhash64(value), F.lit(MAX_RUNS)).cast("int")
    order = F.struct(F.col(id_col), F.xxhash64(value))
    placed = docs.withColumns({"run": F.when(F.col(id_col).isNull(), apart).otherwise(run), "order": order, "value": F.struct(value.alias("value"))})
    first = placed.where("run >= 0").groupBy("run").agg(F.min_by("value", "order").alias("first"))
    in_order = Window.orderBy("run")  # one row per run
    following = first.select(F.col("run"), F.coalesce(F.lead("first").over(in_order), F.first("first").over(in_order)).alias("after"))
    ahead = F.when(F.col("run") >= 0, F.lead("value").over(Window.partitionBy("run").orderBy("order")))
    found = placed.withColumn("ahead", ahead).join(following, "run", "left").withColumn("next", F.coalesce("ahead", "after")["value"])
    return found.drop("run", "order", "value", "ahead", "after")


def compared_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, edited, anchors, edited_anchors, next_anchors) of every document;
    ``edited`` is its text with the last half replaced by the next document's begin."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    both = with_next(texts, "doc_id", F.col("text")).withColumn("next", F.coalesce("next", F.lit("")))
    half = F.floor(F.length("text") / 2).cast("int")
    both = both.withColumn("edited", F.concat(F.left("text", F.length("text") - half), F.left("next", half)))
    found = {"anchors": anchors(F.col("text")), "edited_anchors": anchors(F.col("edited")), "next_anchors": anchors(F.col("next"))}
    return both.withColumns(found).drop("next")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text of ``documents`` and of the text with its last half
    replaced by the next document's begin, how alike all their anchors are, and the
    longest passage, in words, that the next document shares."""
    both = compared_with_next(read_corpus(spark, folder))
    sets = {name: hashes(F.col(found)) for name, found in (("own", "anchors"), ("changed", "edited_anchors"), ("after", "next_anchors"))}
    both = both.withColumns(sets)
    longest = F.array_max(F.transform(shared_passages(F.col("anchors"), F.col("next_anchors")), lambda x: x["length"]))
    return both.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        digest(F.col("anchors")).alias("fingerprint"),
        digest(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("after")).alias("near_next"),
        F.when(F.arrays_overlap("own", "after"), F.coalesce(longest, F.lit(0))).otherwise(0).alias("shared_next"),
    )
