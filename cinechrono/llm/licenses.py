"""License texts and notices, found by MinHash over overlapping windows.

Templates are sorted into sizes, powers of two.  For each size a text is read in
windows of twice as many words, each begun one size after the last, so every
template lies wholly in one window and makes up a quarter of its word pairs or
more.  Signatures of ``HASHES`` single-row bands then meet with a chance above
0.999; the share of the template's pairs that the window holds decides.

A text that holds ``CONTAINED`` of a template has at least one of any set of pairs
that is larger than the rest.  Such a set of each template's longest pairs, which
are rare elsewhere, rules out most texts and windows before any signature.

Licenses that share most of their text are told apart by the pairs they add: of
those found at one place, the one with most pairs there is reported.

Defined cases: null and blank texts match nothing; case and punctuation do not
matter; a text that stands twice is reported at each window that holds it best;
documents that share an id are searched one by one, but reported as one place;
templates of fewer than two words are refused.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinechrono.llm.corpus import read_corpus
from cinechrono.llm.license_texts import TEMPLATES
from cinechrono.llm.sqltexts import bind, grams, least_flipped, positions

HASHES = 32
CONTAINED = 0.85
#: Templates that share this part of the smaller one's pairs are variants of each other.
VARIANT = 0.6


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _pairs(text: Column) -> Column:
    return bind(F.transform(_words(text), lambda w: F.xxhash64(w)), lambda h: grams(h, 2))


def _by_length(text: Column) -> Column:
    """The distinct pairs of a template, the longest first."""

    def sized(w: Column) -> Column:
        lengths = F.transform(positions(F.size(w) - 1), lambda i: F.length(F.get(w, i)) + F.length(F.get(w, i + 1)))
        return F.sort_array(F.arrays_zip(lengths.alias("length"), _pairs(text).alias("pair")), asc=False)

    return F.array_distinct(F.transform(bind(_words(text), sized), lambda x: x["pair"]))


def _signature(pairs: Column) -> Column:
    return F.array(*[F.xxhash64(F.lit(i), least) for i, least in enumerate(least_flipped(pairs, HASHES))])


def _known(spark: SparkSession, templates: dict[str, str]) -> list[dict]:
    """Each template's pairs, those that can't all be missing, its size and its variants' common name."""
    lengths = {name: len(re.findall(r"[^\W_]+", text)) for name, text in templates.items()}
    if min(lengths.values()) < 2:
        raise ValueError("a template needs two words at least")
    table = spark.createDataFrame(list(templates.items()), "license string, notice string")
    pairs = {r.license: r.wanted for r in table.select("license", _by_length(F.col("notice")).alias("wanted")).collect()}
    known: list[dict] = []
    for name, wanted in sorted(pairs.items(), key=lambda x: (-len(x[1]), x[0])):
        size = 1 << (lengths[name] - 1).bit_length()
        near = (k for k in known if k["size"] == size and len({*k["wanted"]} & {*wanted}) >= VARIANT * len(wanted))
        kind = next(near, {"kind": name})["kind"]
        telling = wanted[: int((1 - CONTAINED) * len(wanted) + 1e-9) + 1]
        known.append({"license": name, "kind": kind, "size": size, "wanted": wanted, "telling": telling})
    return known


def license_notices(docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, license, first_word, contained): windows that hold a template."""
    spark = docs.sparkSession
    known = _known(spark, templates or TEMPLATES)
    telling = {size: sorted({p for k in known if k["size"] == size for p in k["telling"]}) for size in sorted({k["size"] for k in known})}
    sizes = F.array(*[F.struct(F.lit(n).alias("size"), F.array(*[F.lit(p) for p in pairs]).alias("telling")) for n, pairs in telling.items()])

    found = docs.select(F.col(id_col).alias("doc_id"), _pairs(F.col(text_col).cast("string")).alias("pairs"))
    found = found.where(F.arrays_overlap("pairs", F.array(*[F.lit(p) for p in sorted(set().union(*telling.values()))])))
    cut = found.select("doc_id", "pairs", F.explode(F.filter(sizes, lambda x: F.arrays_overlap(F.col("pairs"), x["telling"]))).alias("x"))
    begins = F.sequence(F.lit(0), F.size("pairs") - 1, F.col("x.size"))
    held = F.transform(begins, lambda i: F.struct(i.alias("first_word"), F.slice("pairs", i + 1, 2 * F.col("x.size") - 1).alias("held")))
    held = F.filter(held, lambda w: F.arrays_overlap(w["held"], F.col("x.telling")))
    windows = cut.select("doc_id", "x.size", F.explode(held).alias("w")).select("doc_id", "size", "w.*")

    schema = "license string, kind string, size int, wanted array<bigint>"
    signed = spark.createDataFrame([(k["license"], k["kind"], k["size"], k["wanted"]) for k in known], schema)
    signed = signed.select("*", F.explode(_signature(F.col("wanted"))).alias("band"))
    banded = windows.select("*", F.explode(_signature(F.col("held"))).alias("band"))
    met = banded.join(F.broadcast(signed), ["size", "band"])  # one row per template and band
    met = met.withColumn("common", F.size(F.array_intersect("wanted", "held")))
    met = met.withColumn("contained", F.col("common") / F.size("wanted")).where(F.col("contained") >= CONTAINED)
    met = met.select("doc_id", "license", "kind", "first_word", (F.col("first_word") / F.col("size")).cast("int").alias("place"), "common", "contained").distinct()
    around = Window.partitionBy("doc_id", "kind").orderBy("place").rangeBetween(-1, 1)
    best = met.withColumn("most", F.max("common").over(around)).where("common = most")
    return best.select("doc_id", "license", "first_word", "contained")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License texts and notices in all texts of ``documents``."""
    return license_notices(read_corpus(spark, folder))
