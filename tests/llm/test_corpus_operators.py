"""Each corpus operator against a plain brute-force version, on small texts with
nulls, blanks, copies, repeated rows and clashing column names.  All texts here
are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from cinechrono.llm import bytepairs, classmodels, licenses, mixture, outliers, repeated_bytes
from cinechrono.llm import repeated_windows, similar_sets, suffixarray, syncmers

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, start string, ranges string"


def _texts() -> list[str | None]:
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 160))) for _ in range(40)]
    passage = " ".join(draw.choices(vocabulary, k=70))
    for i in range(0, 12, 2):
        texts[i] += "\n" + passage + " " + texts[i + 1]
    near = texts[20].split() * 2
    for i in range(6):
        edited = list(near)
        edited[7 * i] = "changed"
        texts.append(" ".join(edited))
    return [*texts, texts[3], texts[3], "", None, " \t\n", "one", "one", "x" * 900, "x" * 900, "a b c " * 40]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 5 else None, f"s{i % 3}" if i % 7 else None, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words_removed(docs, texts) -> int:
    """Compare with brute force over all windows of 50 words; the words removed."""
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    removed = 0
    for row in repeated_windows.remove_repeated_words(docs).collect():
        w = words[row.doc_id]
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < row.doc_id for j in range(50)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)
        removed += len(gone)
    return removed


def test_repeated_windows(docs, texts, empty):
    assert _words_removed(docs, texts) > 300
    assert repeated_windows.remove_repeated_words(empty).count() == 0


def test_repeated_windows_twice_in_one_document(spark):
    passage, around = ([f"{c}{k}" for k in range(n)] for c, n in (("p", 58), ("x", 120)))
    longer = " ".join([*around[:60], *passage, *around[60:]])
    texts = {3: " ".join(["a", *passage, "b"]), 5: f"{longer} between {longer}"}
    assert _words_removed(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts) == 116


@pytest.mark.parametrize("rivals", [1024, 1])
def test_repeated_bytes(docs, texts, empty, rivals, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "MAX_RIVALS", rivals)
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + 60] for b in raw.values() for k in range(len(b) - 59))
    for row in repeated_bytes.remove_repeated_bytes(docs, window=60).collect():
        b = raw[row.doc_id]
        gone = bytearray(len(b))
        for k in range(len(b) - 59):
            if seen[b[k : k + 60]] > 1:
                gone[k : k + 60] = b"\1" * 60
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(b), sum(gone), spans)
        assert bytes(row.kept) == bytes(x for x, g in zip(b, gone) if not g)
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_suffix_array_orders_all_suffixes():
    draw = np.random.default_rng(1)
    for _ in range(300):
        text = draw.integers(97, 97 + draw.integers(1, 5), draw.integers(0, 60)).astype(np.uint8)
        raw = text.tobytes()
        assert suffixarray.suffix_array(text).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def test_similar_documents(docs, texts, empty):
    similar = similar_sets.Similarity(percent=80, words=3)
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(docs, similar).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert similar_sets.similar_documents(empty, similar).count() == 0


def test_byte_pairs_agree_with_tiktoken_and_decode(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bytepairs.RANK_FILE)
    plain = tiktoken.Encoding(
        "plain", pat_str=bytepairs.PATTERN, mergeable_ranks=bytepairs.encoder(path).ranks, special_tokens={}
    )
    for row in bytepairs.encode(docs, path).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_toxicity_on_texts_not_learnt(spark):
    draw = random.Random(5)
    common = ["".join(draw.choices("aeioumnrst", k=draw.randint(2, 6))) for _ in range(300)]
    rude = ["grobnix", "grobnert", "blaffo"]
    rows = []
    for i in range(900):
        words = draw.choices(common, k=60)
        if i % 3 == 0:
            words[10], words[30], words[50] = draw.choices(rude, k=3)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    scored = classmodels.toxicity_scores(table, table.where("doc_id < 600")).where("doc_id >= 600").collect()
    assert len(scored) == 302 and all(0 <= r.toxicity <= 1 for r in scored)
    assert np.mean([(r.toxicity >= 0.5) == (r.toxic == 1) for r in scored if r.doc_id < 900]) > 0.97
    assert classmodels.toxicity_scores(table, table.where("toxic = 0")).where("toxicity >= 0.5").count() == 0


def test_quality_counts_and_outliers(spark, docs, texts, empty):
    for row in outliers.judged_texts(docs).collect():
        text = texts[row.doc_id] or ""
        w = WORD.findall(text)
        seen = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        counts = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (row.kept and row.base_failed)
    assert outliers.judged_texts(empty).count() == 0
    draw = random.Random(2)
    rows = [(i, " ".join(f"w{draw.random()}"[: draw.randint(3, 9)] + str(k) for k in range(80)) + (" | # |" * 60 if i < 3 else "")) for i in range(60)]
    table = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in outliers.judged_texts(table).where("not kept").collect()} == {0, 1, 2}


def test_mixture_reaches_targets(spark, empty):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(0, 90), "a" if i < 300 else f"s{i % 3}") for i in range(600)] + [(600, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.mixed(table).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    source = {i: s for i, _, s in rows}
    taken, target = Counter(), {}
    for r in got:
        taken[source[r.doc_id]] += r.copies * r.size
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= max(5, 0.01 * t) for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r.size for r in got))
    assert mixture.mixed(empty).count() == 0


@pytest.mark.parametrize("run_rows", [2_000, 7])
@pytest.mark.parametrize("id_type", ["long", "string"])
def test_next_document(docs, texts, run_rows, id_type, monkeypatch):
    monkeypatch.setattr(syncmers, "RUN_ROWS", run_rows)
    nameless = docs.where("doc_id % 3 = 0").select(F.lit(None).cast(id_type).alias("doc_id"), "text")
    table = docs.select(F.col("doc_id").cast(id_type), "text").union(nameless)
    found = syncmers.with_next(table, "doc_id", F.col("text")).collect()
    order = sorted(texts, key=str if id_type == "string" else int)
    after = dict(zip(order, [*order[1:], order[0]]))
    assert {int(r.doc_id): r.next for r in found if r.doc_id is not None} == {i: texts[after[i]] for i in texts}
    assert [r.next for r in found if r.doc_id is None] == [None] * nameless.count()


def _anchor_set(text: str | None, word_hash: dict) -> set:
    """Closed syncmers of a text, written plainly."""
    found = WORD.findall(text or "")
    runs = [tuple(found[i : i + syncmers.SPAN]) for i in range(len(found) - syncmers.SPAN + 1)]
    chosen = {r for r in runs if min(word_hash[w] for w in r) in (word_hash[r[0]], word_hash[r[-1]])}
    return chosen or ({tuple(found)} if found else set())


def test_fingerprints_of_edited_texts(spark, docs, texts, tmp_path):
    long_text = " ".join(f"w{i}" for i in range(20_000))
    known = {**texts, 900: long_text, 901: " ".join(f"v{i}" for i in range(9_000)) + " " + " ".join(f"w{i}" for i in range(5_000, 5_200))}
    table = spark.createDataFrame(list(known.items()), "doc_id long, text string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in syncmers.edited_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(known)
    edited = {}
    for i, after in zip(order, [*order[1:], order[0]]):
        text, following = known[i] or "", known[after] or ""
        half = len(text) // 2
        edited[i] = text[: len(text) - half] + following[:half]
    vocabulary = sorted({w for t in [*known.values(), *edited.values()] for w in WORD.findall(t or "")})
    hashed = spark.createDataFrame([(w,) for w in vocabulary], "w string").select("w", F.xxhash64("w").alias("h"))
    word_hash = {r.w: r.h for r in hashed.collect()}

    def alike(a: str | None, b: str | None) -> float:
        one, two = _anchor_set(a, word_hash), _anchor_set(b, word_hash)
        return len(one & two) / len(one | two) if one | two else 1.0

    assert set(got) == set(known)
    for i, after in zip(order, [*order[1:], order[0]]):
        row = got[i]
        assert row.n_chars == len(known[i] or "")
        assert row.edited_sha256 == hashlib.sha256(edited[i].encode()).hexdigest()
        assert row.near_edited == pytest.approx(alike(known[i], edited[i]))
        assert row.near_next == pytest.approx(alike(known[i], known[after]))
    # One word in a hundred of a very long text stands in the next document too.
    assert got[900].near_next > 0 and 190 <= got[900].shared_next <= 200
    by_text: dict = {}
    assert all(by_text.setdefault(known[i] or "", r.fingerprint) == r.fingerprint for i, r in got.items())


def test_shared_passages_have_places(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    one, two = "a b c d e f g " + passage, passage + " x y z " + passage.replace("p30", "other")
    row = spark.createDataFrame([(one, two), (one, "q r s t u"), ("", None), ("one", "one")], "a string, b string")
    found = row.select(syncmers.shared_passages(syncmers.anchors(row.a), syncmers.anchors(row.b)).alias("x")).collect()
    (shared,) = found[0].x
    assert shared.other_place == shared.place - 7 and shared.length >= 50
    assert [[tuple(p) for p in r.x] for r in found[1:]] == [[], [], [(0, 0, 1)]]


def test_fingerprints_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert syncmers.edited_fingerprints(spark, str(tmp_path)).count() == 0


def test_license_notices(spark):
    """Every template, whole and with each fortieth word changed, within running text;
    a text that only speaks of licenses has none."""
    draw = random.Random(5)

    def running(n: int) -> str:
        return " ".join(draw.choice(("the", "of", "software", "terms", "any", f"w{draw.randrange(999)}")) for _ in range(n))

    rows, wanted = [], set()
    for i, (name, notice) in enumerate(licenses.TEMPLATES.items()):
        changed = [w if k % 40 != 20 else "changed" for k, w in enumerate(notice.split())]
        for at, text in ((i, notice.upper()), (100 + i, " ".join(changed))):
            rows.append((at, f"{running(37 * i)} {text}. {running(300)}"))
            wanted.add((at, name))
    rows += [(900, None), (901, ""), (902, "a license to print money, without warranty of any kind"), (None, running(50))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in licenses.license_notices(table).collect()}
    # The Apache header begins with the short notice.
    assert got - {(i, "Apache-2.0") for i, _ in wanted} == {x for x in wanted if x[1] != "Apache-2.0"}
    assert {x for x in wanted if x[1] == "Apache-2.0"} <= got
    assert licenses.license_notices(table.limit(0)).count() == 0


def test_license_notices_amid_other_words(spark):
    draw = random.Random(6)
    rows = []
    for i in range(600):
        words = [f"w{draw.randrange(10**6)}" for _ in range(60)]
        words.insert(draw.randint(10, 50), ("Public domain", "All rights reserved")[i % 2])
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    templates = {"public-domain": "Public domain", "all-rights-reserved": "All rights reserved"}
    found = licenses.license_notices(table, templates).select("doc_id").distinct().count()
    assert found >= 597
