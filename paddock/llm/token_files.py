"""Token ids of a corpus in compact binary files, and reading them back.

Texts are encoded in the order of their key.  Ids are packed by Simple-8b: a 64-bit word
holds a selector in its top four bits and below it as many ids as fit at one width, from
sixty ids of one bit to one of sixty.  An id that needs more bits is an escape: it stands
in a list of its own, and its word holds the place in that list.

A file is a Parquet table with one row, a *page*, for some whole documents:

* ``part``, ``start``: the pages' order, and how many ids of the part come before;
* ``keys``, ``ends``: the documents, and where the ids of each end in the page;
* ``words``: the packed words, little-endian;
* ``blocks``: the first word of every 1,024 ids, so that a reader can start at any of them;
* ``escapes``: ids of more than 60 bits.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from tokenizers import Tokenizer

from paddock.llm.shared import slices
from paddock.session import new_run_id, work_root

BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)  # id width by selector
HELD = 60 // BITS.astype(np.int64)  # ids in a word by selector
ESCAPE = 15
BLOCK = 1024
PAGE_BYTES = 4 << 20  # of text
KNOWN_BYTES = 24 << 20
JOINED = 2000  # words in one line for the tokenizer
ENCODED_AT_ONCE = 8

SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Non-negative ids as Simple-8b ``(words, first word of each block, escapes)``."""
    blocks = -(-len(ids) // BLOCK)
    values = np.zeros((blocks, BLOCK + 60), np.uint64)
    length = np.minimum(len(ids) - BLOCK * np.arange(blocks), BLOCK)
    values[:, :BLOCK] = np.append(ids.astype(np.uint64), np.zeros(blocks * BLOCK - len(ids), np.uint64)).reshape(blocks, BLOCK)
    width = np.frexp(values[:, :BLOCK].astype(np.float64))[1].astype(np.uint8)
    # The best selector of a word that would start at each id: the widest of the next ids must fit.
    best, widest, seen = np.full(width.shape, ESCAPE, np.uint8), width.copy(), 1
    for selector in range(len(BITS) - 1, -1, -1):
        for seen in range(seen, HELD[selector]):
            np.maximum(widest[:, :-seen], width[:, seen:], out=widest[:, :-seen])
        seen = HELD[selector]
        np.copyto(best, np.uint8(selector), where=widest <= np.uint8(BITS[selector]))
    # All blocks step from word to word at the same time.
    step, at, starts = np.append(HELD, [0, 1])[best], np.zeros(blocks, np.int64), []
    row = np.arange(blocks)
    while (going := at < length).any():
        starts.append(np.where(going, at, BLOCK))
        at = np.where(going, at + step[row, np.minimum(at, BLOCK - 1)], BLOCK)
    starts = np.array(starts, np.int64).reshape(len(starts), blocks).T
    row, order = np.nonzero(starts < BLOCK)
    start = starts[row, order]
    selector, at, values = best[row, start], row * (BLOCK + 60) + start, values.ravel()
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector[selector != ESCAPE]):
        i = np.flatnonzero(selector == s)
        word, first = words[i], at[i]
        for k in range(HELD[s]):
            word |= values[first + k] << np.uint64(k * int(BITS[s]))
        words[i] = word
    i = np.flatnonzero(selector == ESCAPE)
    words[i] |= np.arange(len(i), dtype=np.uint64)
    return words, np.searchsorted(row, np.arange(blocks)).astype(np.int32), values[at[i]]


def unpack(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of these words; ``words`` and ``blocks`` may be those of some whole blocks only."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    held = np.append(HELD, [0, 1])[selector]
    first = np.cumsum(held) - held
    row = np.repeat(np.arange(len(blocks)), np.diff(np.append(blocks, len(words))))
    at = first - first[blocks][row] + row * (BLOCK + 60)
    out = np.zeros(len(blocks) * (BLOCK + 60), np.uint64)
    for s in np.unique(selector[selector != ESCAPE]):
        i, places = np.flatnonzero(selector == s), np.arange(HELD[s])
        mask = (np.uint64(1) << BITS[s]) - np.uint64(1)
        out[at[i, None] + places] = words[i, None] >> BITS[s] * places.astype(np.uint64) & mask
    i = np.flatnonzero(selector == ESCAPE)
    out[at[i]] = escapes[(words[i] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out.reshape(-1, BLOCK + 60)[:, :BLOCK].ravel()[:n]


class WordTokenizer:
    """Gives each word to the tokenizer once, and puts the ids of texts together from those of words.

    It takes a byte-level BPE that starts a new word at a single space, so that texts may be
    cut before spaces.  White space next to such a space belongs to one word with it; texts
    with such runs are encoded whole.
    """

    def __init__(self, file: str) -> None:
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.tokenizer.model._resize_cache(0)
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known, self.counts, self.ids = pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0, np.uint32)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each text, all ids)."""
        found = [np.array(x.ids, np.uint32) for i in range(0, len(texts), ENCODED_AT_ONCE)
                 for x in self.tokenizer.encode_batch_fast(texts[i:i + ENCODED_AT_ONCE], add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64, len(found)), np.concatenate([*found, np.empty(0, np.uint32)])

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that follow a space, which they come without."""
        edge = pc.or_(pc.match_substring_regex(words, f"^(?:{SPACE}|$)"), pc.match_substring_regex(words, f"{SPACE}$"))
        edge = edge.to_numpy(zero_copy_only=False)
        plain, counts = words.filter(pa.array(~edge)), np.zeros(len(words), np.int64)
        offsets = np.append(np.arange(0, len(plain), JOINED), len(plain)).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(offsets, plain), " ")
        _, ids = self._encoded([f" {line}" for line in lines.to_pylist()])
        starts = np.flatnonzero(self.after_space[ids])
        counts[~edge] = np.diff(np.append(starts, len(ids)))
        counts[edge], others = self._encoded([f" {word}" for word in words.filter(pa.array(edge)).to_pylist()])
        out = np.empty(counts.sum(), np.uint32)
        single = np.repeat(edge, counts)
        out[~single], out[single] = ids, others
        return counts, out

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, where each text's ids end); every text is closed by the id ``end``."""
        runs = pc.match_substring_regex(texts, f"{SPACE} (?:{SPACE}|$)|^ (?:{SPACE}|$)").to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.if_else(pa.array(runs), "", texts), " ")
        pieces = parts.flatten().dictionary_encode()
        words, code = pieces.dictionary, pieces.indices.to_numpy().astype(np.int64)
        if self.known.nbytes > KNOWN_BYTES:
            self.known, self.counts, self.ids = self.known[:0], self.counts[:0], self.ids[:0]
        place = pc.index_in(words, value_set=self.known)
        unknown = place.is_null()
        new, place = words.filter(unknown), pc.fill_null(place, -1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.known) + np.arange(len(new))
        counts, ids = self._words(new)
        self.known = pa.concat_arrays([self.known, new])
        self.counts, self.ids = np.append(self.counts, counts), np.append(self.ids, ids)
        # Behind the known words: the closing id, then what each text begins with, or all of it.
        starts = parts.offsets.to_numpy()[:-1] - parts.offsets[0].as_py()
        first = pc.if_else(pa.array(runs), texts, words.take(pa.array(code[starts])))
        counts, ids = self._encoded(first.to_pylist())
        counts, ids = np.concatenate([self.counts, [1], counts]), np.concatenate([self.ids, np.array([end], np.uint32), ids])
        code = place[code]
        code[starts] = len(self.known) + 1 + np.arange(len(texts))
        code = np.insert(code, np.append(starts[1:], len(code)), len(self.known))
        length = counts[code]
        source = np.repeat((np.cumsum(counts) - counts)[code] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        closing = np.append(starts[1:], len(pieces)) + np.arange(len(texts))
        return ids[source], np.cumsum(length)[closing]


@lru_cache(1)
def _tokenizer(file: str) -> WordTokenizer:
    """One for each Python worker; it keeps its words from task to task."""
    return WordTokenizer(file)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                      end: int = 0) -> None:
    """Encode every text in ascending order of ``key`` and write its ids to new files in ``path``.

    ``tokenizer`` is the content of a tokenizer file.  The id ``end`` closes every document.
    Null and empty texts have no other ids.  Rows without a key come first; rows with equal
    keys stay apart, ordered by text.  Other columns are ignored.
    """
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
                           T.StructField("ends", T.ArrayType(T.LongType())), T.StructField("words", T.BinaryType()),
                           T.StructField("blocks", T.ArrayType(T.IntegerType())),
                           T.StructField("escapes", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = _tokenizer(file.value), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", PAGE_BYTES):
            if batch.num_rows:
                ids, ends = words.encode(pc.fill_null(batch.column("text"), ""), end)
                packed, blocks, escapes = pack(ids)
                keys = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("key"))
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([start]), keys, pa.array([ends]),
                    pa.array([packed.astype("<u8").tobytes()]), pa.array([blocks]),
                    pa.array([escapes.view(np.int64)], pa.list_(pa.int64()))], names=schema.names)
                start += len(ids)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(run, schema).write.parquet(path)


def _read(spark: SparkSession, path: str, key: str, columns: str,
          values: Callable[[list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """``(key, start)`` of every document, with the columns that ``values`` makes of a page's ids."""
    pages = spark.read.parquet(path)
    # One number for each part, not for each document, passes through the driver.
    sizes = pages.groupBy("part").agg(F.max(F.col("start") + F.element_at("ends", -1)).alias("n")).orderBy("part").collect()
    before = dict(zip([r.part for r in sizes], np.cumsum([0, *(r.n for r in sizes)]).tolist()))
    kind = pages.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, keys, ends, words, blocks, escapes in zip(*batch.columns):
                ends, blocks, escapes = (x.values.to_numpy() for x in (ends, blocks, escapes))
                ids = unpack(np.frombuffer(words.as_py(), "<u8"), blocks, escapes.view(np.uint64), int(ends[-1]))
                starts = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_arrays([
                    keys.values, pa.array(starts + (before[part.as_py()] + start.as_py())),
                    *values(np.split(ids, ends[:-1]))], names=names)

    schema = f"`{key}` {kind}, start long, {columns}"
    names = [key, "start", *(column.split()[0] for column in columns.split(", "))]
    return pages.select("part", "start", "keys", "ends", "words", "blocks", "escapes").mapInArrow(run, schema)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``(key, start, ids array<long>)`` of every document; ``start`` counts the ids of all documents before it."""
    return _read(spark, path, key, "ids array<long>", lambda docs: [pa.array([d.view(np.int64) for d in docs], pa.list_(pa.int64()))])


def token_checksums(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``(key, start, n_tokens, ids_crc32)`` as read from the files: CRC-32 of the ids as 32-bit little-endian numbers."""
    def values(docs: list[np.ndarray]) -> list[pa.Array]:
        return [pa.array([len(d) for d in docs], pa.int64()), pa.array([zlib.crc32(d.astype("<u4")) for d in docs], pa.int64())]
    return _read(spark, path, key, "n_tokens long, ids_crc32 long", values)


def tokenizer_file(folder: str | None = None) -> str:
    """The content of the 50k byte-level tokenizer in ``folder``, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and return what the files hold for each document."""
    path = f"{work_root(spark)}/tokens-{new_run_id()}"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file())
    return token_checksums(spark, path)
