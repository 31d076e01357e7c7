"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the copies of it that the mix should hold.  Of all
rates that give every source its target number of words, entropy balancing takes
those closest to one; they are exponentially tilted by the document's size and
bounded by the largest number of copies.  The tilt of each source solves a convex
dual problem by Newton steps.  Rates then become whole copies: going from large
documents to small ones, what rounding leaves over is carried on, so a source's
words come as near to its target as its smallest documents allow.

Documents of a source are counted in size classes, at most 1/32 wide and dealt
into ``PARTS`` by hash.  The classes of a source are bounded whatever its share
of the rows, so the steps run on them side by side for all sources, and only
places within a class and part are counted over single rows.

Defined cases: null and blank texts have size 0 and give nothing; a null source
is a source, ordered last; a source without words has target 0; equal rows are
told apart by nothing and may get different copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinechrono.llm.corpus import read_corpus
from cinechrono.llm.sqltexts import words
from cinechrono.session import RunStore

MAX_COPIES = 3
WEIGHTS = (5.0, 2.0, 1.0)
NEWTON_STEPS = 40
PARTS = 8


def capped_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: shares of all words by
    weight, in the order of names, none above ``most`` times its source's size.

    Filling sources in ascending order of size per weight settles every cap at
    once: a source is capped when those before it are and its share still
    exceeds its bound."""
    named = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(named) - 1) % len(weights))
    bound = most * F.col("source_size")
    order = Window.orderBy(bound / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    free = F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(before), F.lit(0))
    level = free / F.sum("weight").over(onward)
    filled = sources.withColumn("weight", weight).withColumn("level", level).withColumn("capped", bound / F.col("weight") <= F.col("level"))
    open_level = F.min(F.when(~F.col("capped"), F.struct(bound / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"]
    target = F.when(F.col("capped"), bound.cast("double")).otherwise(F.col("weight") * open_level)
    return filled.withColumn("target", F.when(F.col("source_size") == 0, F.lit(0.0)).otherwise(target)).select("source", "source_size", "target")


def size_class(size: Column) -> Column:
    """Sizes to 64 each for themselves, then 32 classes per doubling."""
    double = F.greatest(F.floor(F.log2(F.greatest(size, F.lit(1)).cast("double"))) - 5, F.lit(0)).cast("int")
    return double * 1_000 + F.floor(size / F.pow(F.lit(2.0), double)).cast("int")


def rate(tilt: Column, size: Column, most: int) -> Column:
    """Copies per document: 1 without tilt, between 0 and ``most`` with any."""
    return F.lit(float(most)) / (1 + (most - 1) * F.exp(-tilt * size))


def solved_tilts(classes: DataFrame, most: int) -> DataFrame:
    """Per source the tilt that gives its target, by guarded Newton steps on the
    counts of its size classes (mean size over the source's mean, words)."""

    def step(state: Column, _: Column) -> Column:
        def add(total: Column, c: Column) -> Column:
            r = rate(state["tilt"], c["relative"], most)
            return F.struct((total["words"] + r * c["words"]).alias("words"), (total["slope"] + c["words"] * c["relative"] * r * (1 - r / most)).alias("slope"))

        sums = F.aggregate("classes", F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope")), add)

        def move(s: Column) -> Column:
            short = s["words"] < F.col("target")
            low = F.when(short, state["tilt"]).otherwise(state["low"])
            high = F.when(short, state["high"]).otherwise(state["tilt"])
            newton = state["tilt"] + (F.col("target") - s["words"]) / F.greatest(s["slope"], F.lit(1e-12))
            inside = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
            return F.struct(inside.alias("tilt"), low.alias("low"), high.alias("high"))

        return F.transform(F.array(sums), move)[0]

    start = F.struct(F.lit(0.0).alias("tilt"), F.lit(-1e3).alias("low"), F.lit(1e3).alias("high"))
    return classes.withColumn("tilt", F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)["tilt"])


def class_copies(solved: DataFrame, most: int) -> DataFrame:
    """(source_key, class, part, n, copies): whole copies that the documents of a
    class share, large classes first, each taking over what is left so far."""

    def give(state: Column, c: Column) -> Column:
        due = state["left"] + rate(F.col("tilt"), c["relative"], most) * c["words"]
        size = c["words"] / c["n"]
        copies = F.least(F.greatest(F.round(due / size), F.lit(0.0)), c["n"] * most)
        given = F.struct(c["class"].alias("class"), c["part"].alias("part"), c["n"].alias("n"), copies.cast("long").alias("copies"))
        return F.struct((due - copies * size).alias("left"), F.array_append(state["given"], given).alias("given"))

    none = F.array().cast("array<struct<class:int,part:int,n:bigint,copies:bigint>>")
    given = F.aggregate("classes", F.struct(F.lit(0.0).alias("left"), none.alias("given")), give)["given"]
    return solved.select("source_key", F.explode(given).alias("c")).select("source_key", "c.*")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """(doc_id, size, source_size, target, copies) per row."""
    store = RunStore(docs.sparkSession)
    key = F.xxhash64(F.col("source").isNull(), F.col("source"))
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.size(words(F.col(text_col))).cast("long").alias("size"))
    sized = sized.withColumns({"source_key": key, "class": size_class(F.col("size")), "part": F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")})
    sized = store.write(sized, "sizes")
    counts = store.write(sized.groupBy("source", "source_key", "class", "part").agg(F.count("*").alias("n"), F.sum("size").alias("words")), "classes")
    targets = store.write(capped_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most).withColumn("source_key", key), "targets")

    mean = counts.where("words > 0").groupBy("source_key").agg((F.sum("words") / F.sum("n")).alias("mean"))
    shaped = counts.where("words > 0").join(mean, "source_key").groupBy("source_key").agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("class", "part", F.col("n").cast("double").alias("n"), F.col("words").cast("double").alias("words"), (F.col("words") / F.col("n") / F.col("mean")).alias("relative"))))).alias("classes")
    )
    solved = store.write(solved_tilts(shaped.join(targets.select("source_key", "target"), "source_key"), most), "tilts")
    given = class_copies(solved.withColumn("classes", F.transform("classes", lambda c: c.withField("n", c["n"].cast("long")))), most)

    place = F.row_number().over(Window.partitionBy("source_key", "class", "part").orderBy(F.xxhash64("doc_id"), "doc_id"))
    shared = sized.withColumn("place", place).join(given, ["source_key", "class", "part"], "left")
    extra = (F.col("place") <= F.col("copies") % F.col("n")).cast("long")
    copies = F.coalesce(F.floor(F.col("copies") / F.col("n")) + extra, F.lit(0)).cast("long")
    return shared.withColumn("copies", copies).join(targets.drop("source"), "source_key").select("doc_id", "size", "source_size", "target", "copies")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that each of ``documents`` gives to a mix of its sources."""
    return mixed(read_corpus(spark, folder)).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
