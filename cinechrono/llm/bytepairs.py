"""Byte-level BPE encoding and decoding with a given vocabulary.

Each match of the split pattern is encoded on its own, in two tiers.  A minimal
perfect hash over the vocabulary answers pre-tokens that are tokens themselves.
Any other is taken apart into linked bytes, and a heap of mergeable neighbours
joins the pair of lowest rank until none is left.  Tasks remember recent
pre-tokens, up to a fixed number.

Defined cases: a null text is empty and has no ids; text that looks like a
special token is ordinary text; any valid Unicode text decodes to itself.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinechrono.llm.corpus import read_corpus

#: How the rank files' vocabularies split text before any merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pre-tokens a task remembers before it starts afresh.
REMEMBERED = 400_000


class PerfectHash:
    """A minimal perfect hash from the tokens of a vocabulary to their ids.

    Tokens fall into small groups by one hash.  Each group, largest first, gets
    the first seed that sends its tokens to free slots; there are as many slots
    as tokens.  A token alone in its group takes a slot that is left, noted as a
    negative seed.  A lookup hashes twice at most and compares one token."""

    def __init__(self, tokens: dict[bytes, int]):
        self.size = len(tokens)
        self.seeds = [0] * (self.size // 3 + 1)
        self.slots: list[tuple[bytes, int] | None] = [None] * self.size
        groups: dict[int, list[bytes]] = {}
        for token in tokens:
            groups.setdefault(self._group(token), []).append(token)
        for group, members in sorted((x for x in groups.items() if len(x[1]) > 1), key=lambda x: -len(x[1])):
            seed = 1
            while True:
                places = {self._slot(token, seed) for token in members}
                if len(places) == len(members) and all(self.slots[p] is None for p in places):
                    break
                seed += 1
            self.seeds[group] = seed
            for token in members:
                self.slots[self._slot(token, seed)] = (token, tokens[token])

        left = (p for p, found in enumerate(self.slots) if found is None)
        alone = [(group, members[0]) for group, members in groups.items() if len(members) == 1]
        for place, (group, token) in zip(list(left), alone):
            self.seeds[group] = -place - 1
            self.slots[place] = (token, tokens[token])

    def _group(self, token: bytes) -> int:
        return hash(token) % len(self.seeds)

    def _slot(self, token: bytes, seed: int) -> int:
        return hash((token, seed)) % self.size if seed >= 0 else -seed - 1

    def get(self, token: bytes) -> int | None:
        found = self.slots[self._slot(token, self.seeds[self._group(token)])]
        return found[1] if found is not None and found[0] == token else None


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token: its bytes joined pair by pair, lowest rank first and
    leftmost among equals."""
    n = len(word)
    end = list(range(1, n + 1))  # where the part that begins here ends; 0 once it is taken
    before = list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(word[i : end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if (left := before[i]) >= 0 and (rank := ranks.get(word[left:stop])) is not None:
            heapq.heappush(heap, (rank, left, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : end[i]]])
        i = end[i]
    return ids


class Encoder(dict):
    """Ids of pre-tokens as little-endian 32-bit numbers, filled as they come."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.whole = PerfectHash(self.ranks)
        self.tokens = dict((i, t) for t, i in self.ranks.items())
        self.split = regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        known = self.whole.get(raw)
        ids = [known] if known is not None else merge(raw, self.ranks)
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encode(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``token_ids`` (little-endian 32-bit ids) and
    ``decoded`` (the bytes that the ids stand for), both binary.

    Spark sends ``rank_file`` to every executor once."""
    spark = docs.sparkSession
    spark.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(SparkFiles.get(name))
        for batch in batches:
            ids = [bpe.encode(t.as_py() or "") for t in batch.column("text")]
            decoded = [bpe.decode(x) for x in ids]
            row = batch.column("row")
            yield pa.RecordBatch.from_arrays([row, pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], names=["row", "token_ids", "decoded"])

    others = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    packed = docs.select(F.struct(*others).alias("row"), F.col(text_col).cast("string").alias("text"))
    schema = f"row {packed.schema['row'].dataType.simpleString()}, token_ids binary, decoded binary"
    return packed.mapInArrow(run, schema).select("row.*", "token_ids", "decoded")


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of each text of ``documents``, with digests of its ids and
    of the bytes they decode to."""
    rank_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    texts = read_corpus(spark, folder).select("doc_id", "text")
    return encode(texts, rank_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
