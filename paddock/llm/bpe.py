"""Byte-level BPE encoding and decoding of whole texts.

The new words of some thousand texts are merged together: an inverted index leads from
every mergeable pair, by rank, to its places in all the words; pairs are applied in rank
order, each in all its places at once, and only the neighbours of a merge are looked at
again.  Words that a task has already met are looked up.  No shuffle; memory is bounded by
one batch and the word cache, and free again when the task ends.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from paddock.llm.shared import slices

# White space as Unicode defines it; re and regex each add other control characters to \s.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                     rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Boundaries of these chunks are always boundaries of words too.
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CACHED_CHUNKS = 250_000
TEXT_AT_ONCE = 3 << 20
NONE = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """All merges over many words together, lowest rank first."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        self.keys, self.merged = (left << 32 | right)[order], merged[order].astype(np.int32)
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # Merges after which the word may hold a lower one: these go one at a time in each word.
        self.falling = set(left[merged < left].tolist()) | set(right[merged < right].tolist())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, or NONE."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], NONE)

    def apply(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, packed as 32-bit integers."""
        if not words:
            return []
        data = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
        ends = np.cumsum([0, *(len(w) + 1 for w in words)])
        token, n = self.byte[data], len(data)
        token[ends] = -1
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        rank = np.full(n, NONE, np.int32)  # of the pair that starts at each place
        rank[:-1] = self.rank(token[:-1], token[1:])
        fresh = np.zeros(n, bool)  # merged in this step
        places: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def index(at: np.ndarray) -> None:
            """File places under the rank of their pair."""
            at = at[rank[at] != NONE]
            if not len(at):
                return
            found = rank[at]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(at)]
            for key, a, b in zip(found[bounds[:-1]].tolist(), bounds, bounds[1:]):
                if key in places:
                    places[key].append(at[a:b])
                else:
                    places[key] = [at[a:b]]
                    heapq.heappush(queue, key)

        index(np.arange(n))
        while queue:
            low = heapq.heappop(queue)
            at = places.pop(low)
            at = at[0] if len(at) == 1 else np.sort(np.concatenate(at))
            at = at[rank[at] == low]
            if low in self.falling and len(at) > 1:
                word = np.searchsorted(ends, at)
                first = np.append(True, word[1:] != word[:-1])
                later, at = at[~first], at[first]
                index(later)
            elif len(at) > 1 and (touching := after[at[:-1]] == at[1:]).any():
                run = np.arange(len(at))
                run -= np.maximum.accumulate(np.where(np.append(False, touching), 0, run))
                at = at[run % 2 == 0]
            gone = after[at]
            token[at], token[gone], rank[gone] = low, -2, NONE
            after[at] = right = after[gone]
            before[right] = at
            left = before[at]
            fresh[at] = True
            left = left[~fresh[left]]
            fresh[at] = False
            rank[at], rank[left] = self.rank(token[at], token[right]), self.rank(token[left], token[after[left]])
            index(np.concatenate([at, left]))
        live = token >= 0
        ids, bounds = token[live].tobytes(), (4 * np.cumsum(live)[ends]).tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


class Encoder:
    """Encodes and decodes with one set of ranks; keeps the chunks it has met."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.merges, self.chunks = ranks, Merges(ranks), {}
        self.token = {rank: token for token, rank in ranks.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.clear()
        split = [CHUNK.findall(text) for text in texts]
        new = {chunk: WORD.findall(chunk) for chunk in set(chain.from_iterable(split)).difference(self.chunks)}
        words = {word: word.encode() for word in set(chain.from_iterable(new.values()))}
        known = {word: np.int32(self.ranks[raw]).tobytes() for word, raw in words.items() if raw in self.ranks}
        words = {word: raw for word, raw in words.items() if word not in known}
        known.update(zip(words, self.merges.apply(list(words.values()))))
        self.chunks.update((chunk, known[parts[0]] if len(parts) == 1 else b"".join(map(known.__getitem__, parts)))
                           for chunk, parts in new.items())
        return [np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), np.int32) for chunks in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token.__getitem__, ids.tolist()))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids",
           decoded: str | None = None) -> DataFrame:
    """Add ``ids array<int>``, and with ``decoded`` the bytes that the ids decode to.

    Null and empty texts have no ids and decode to no bytes.  Other columns stay as they
    are; existing columns called ``ids`` or ``decoded`` are replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    docs = docs.drop(*[c for c in (ids, decoded) if c])
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    if decoded:
        schema = schema.add(decoded, T.BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in slices(batches, text, TEXT_AT_ONCE):
            found = encoder.encode([t or "" for t in batch.column(text).to_pylist()])
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            out = [*batch.columns, pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.empty(0, np.int32)]))]
            if decoded:
                out.append(pa.array([encoder.decode(x) for x in found], pa.binary()))
            yield pa.RecordBatch.from_arrays(out, names=schema.names)

    return docs.mapInArrow(run, schema)


def decode(rows: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that ``ids`` stand for; null ids give no bytes, unknown ids raise KeyError."""
    ranks = rows.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    rows = rows.drop(decoded)
    schema = T.StructType([*rows.schema.fields, T.StructField(decoded, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            out = [encoder.decode(np.array(x or [], np.int32)) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], names=schema.names)

    return rows.mapInArrow(run, schema)


def ranks_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def run_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rows = encode(docs, ranks_file(), decoded="decoded")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
