"""Removing byte strings of 100 bytes or more that already occurred earlier in a corpus.

Every 100-byte window is filed under its smallest 24-byte gram hash, so equal windows
always meet under one hash.  Neighbouring windows with the same hash travel as one run.
First only hashes are exchanged, to find those that occur more than once; then the text
of those runs.  There the windows are put in suffix order, in which an earlier equal
window stands directly before a later one: that is where the longest-previous-factor
array reaches 100.  Those windows are cut, and the first copy of each stays.

A gram can stand in very many different texts.  The windows of such a hash are dealt out
one by one, each by a 128-bit hash of its own, and all but the first of equal ones are
cut; so no task holds more than about ``GROUP_BYTES`` of text under one hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from paddock.llm.shared import mixed, signed, slices, utf8

LENGTH = 100
GRAM = 24
PIECE = 1 << 20  # longer texts are hashed in pieces of this many bytes
RUNS_AT_ONCE = 500_000
SUFFIX_BYTES = 1 << 20
GROUP_BYTES = 2 << 20


def runs_of(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same smallest gram hash: (hash, start, number of windows, periodic).

    In a periodic run the gram occurs more than once, so the run may repeat itself.
    """
    h = text.astype(np.uint64) + np.uint64(1)
    for k, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9),
                      (8, 0xD6E8FEB86659FD93), (8, 0xA0761D6478BD642F)):
        h = h[:-k] * np.uint64(factor) + (h[k:] ^ (h[k:] >> np.uint64(31)))
    grams = h = mixed(h)
    width, k = LENGTH - GRAM + 1, 1
    while 2 * k <= width:
        h = np.minimum(h[:-k], h[k:])
        k *= 2
    if width > k:
        h = np.minimum(h[:k - width], h[width - k:])
    start = np.append(0, np.flatnonzero(h[1:] != h[:-1]) + 1)
    n, h = np.diff(start, append=len(h)), h[start]
    windows = sliding_window_view(grams, width)
    first = start + (windows[start] == h[:, None]).argmax(1)
    last = start + n + width - 2 - (windows[start + n - 1] == h[:, None])[:, ::-1].argmax(1)
    return h, start, n, first != last


def packed(start: np.ndarray, n: np.ndarray, repeated: np.ndarray, later: np.ndarray) -> np.ndarray:
    """A run's place and state in one long, which halves what is exchanged."""
    return start.astype(np.int64) << 23 | n.astype(np.int64) << 2 | repeated.astype(np.int64) << 1 | later


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs with at most one row for each hash in need of others; further ones are known to repeat."""
    found: list[list[np.ndarray]] = []
    size = 0

    def emit() -> pa.RecordBatch:
        h, start, n, periodic, doc = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(h, kind="stable")
        h = h[order]
        new = np.append(True, h[1:] != h[:-1])
        repeated = ~new | np.append(~new[1:], False) | periodic[order]
        return pa.RecordBatch.from_arrays([pa.array(signed(h)), pa.array(doc[order]), pa.array(
            packed(start[order], n[order], repeated, ~new))], names=["hash", "doc", "run"])

    for batch in slices(batches, "text"):
        for doc, text in zip(batch.column("doc").to_pylist(), utf8(batch.column("text"))):
            for at in range(0, len(text or b"") - LENGTH + 1, PIECE):
                h, start, n, periodic = runs_of(np.frombuffer(text, np.uint8)[at:at + PIECE + LENGTH - 1])
                found.append([h, start + at, n, periodic, np.full(len(h), doc)])
                size += len(h)
        if size > RUNS_AT_ONCE:
            yield emit()
            found, size = [], 0
    if found:
        yield emit()


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by hash, those that repeat here or are known to; one row is carried over."""
    last = None
    for batch in batches:
        batch = batch if last is None else pa.concat_batches([last, batch])
        if batch.num_rows:
            hashes, run = batch.column("hash").to_numpy(), batch.column("run").to_numpy()
            same = hashes[1:] == hashes[:-1]
            run = run | (np.append(same, False) | np.append(False, same)).astype(np.int64) << 1
            batch = batch.set_column(2, "run", pa.array(run))
            last = batch.slice(len(run) - 1)
            yield batch.slice(0, len(run) - 1).filter(pa.array(run[:-1] & 2 > 0))
    if last is not None:
        yield last.filter(pa.array(last.column("run").to_numpy() & 2 > 0))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each run once; a run whose text came earlier in the same batch is cut at once."""
    names = ["hash", "doc", "start", "n", "piece"]
    for batch in slices(batches, "text", 8 << 20):
        seen, rows = set(), []
        texts = utf8(batch.column("text"))
        runs = batch.column("runs")
        bounds, fields = runs.offsets.to_numpy(), runs.values.flatten()
        hashes, packed_runs = (x.to_numpy() for x in fields)
        starts, counts = packed_runs >> 23, packed_runs >> 2 & (1 << 21) - 1
        docs = batch.column("doc").to_numpy()
        for i in np.argsort(docs, kind="stable").tolist():
            a, b = bounds[i], bounds[i + 1]
            order = np.argsort(starts[a:b]) + a
            for h, start, n in zip(hashes[order].tolist(), starts[order].tolist(), counts[order].tolist()):
                piece = texts[i][start:start + n + LENGTH - 1]
                if piece in seen:
                    rows.append((start * 0x9E3779B1 ^ h, docs[i], start, n, None))
                else:
                    seen.add(piece)
                    rows.append((h, docs[i], start, n, piece))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))], names=names)


def by_weight(batches: Iterator[pa.RecordBatch], group_bytes: int) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Of rows sorted by hash, whole light groups together, and heavy groups in parts: (rows, heavy)."""
    held = heavy = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        hashes, held = rows.column("hash").to_numpy(), None
        if heavy is not None and (done := int(np.searchsorted(hashes, heavy, "right"))):
            yield rows.slice(0, done), True
            rows, hashes = rows.slice(done), hashes[done:]
        if not len(hashes):
            continue
        starts = np.append(0, np.flatnonzero(hashes[1:] != hashes[:-1]) + 1)
        ends = np.append(starts[1:], len(hashes))
        sizes = np.add.reduceat(pc.fill_null(pc.binary_length(rows.column("piece")), 0).to_numpy().astype(np.int64), starts)
        heavy = hashes[-1] if sizes[-1] > group_bytes else None
        if heavy is None:  # the last group may go on in the next batch
            held, starts, ends, sizes = rows.slice(starts[-1]), starts[:-1], ends[:-1], sizes[:-1]
        first = weight = 0
        for start, end, size in zip(starts.tolist(), ends.tolist(), sizes.tolist()):
            if start > first and (size > group_bytes or weight + size > SUFFIX_BYTES):
                yield rows.slice(first, start - first), False
                first, weight = start, 0
            if size > group_bytes:
                yield rows.slice(start, end - start), True
                first = end
            else:
                weight += size
        if len(ends) and ends[-1] > first:
            yield rows.slice(first, ends[-1] - first), False
    if held is not None:
        yield held, False


def _cut(group_bytes: int):
    """Of runs sorted by hash, the spans whose windows occurred earlier; heavy groups are left to ``_windows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, heavy in by_weight(batches, group_bytes):
            rows = rows.filter(pc.is_null(rows.column("piece"))) if heavy else rows
            yield pa.RecordBatch.from_arrays(repeats_in(rows), names=["doc", "start", "end"])
    return run


def repeats_in(rows: pa.RecordBatch) -> list[pa.Array]:
    """Spans (doc, start, end) of the windows for which the suffix order shows an earlier equal one."""
    doc, start, n = (rows.column(c).to_numpy() for c in ("doc", "start", "n"))
    cut = [(doc[i := np.flatnonzero(rows.column("piece").is_null().to_numpy(zero_copy_only=False))],
            start[i], start[i] + n[i] + LENGTH - 1)]
    order = np.lexsort((start, doc))
    order = order[rows.column("piece").is_valid().to_numpy(zero_copy_only=False)[order]]
    if len(order):
        pieces = rows.column("piece").take(pa.array(order)).to_pylist()
        doc, start, n = doc[order], start[order], n[order].astype(np.int64)
        text = np.frombuffer(b"".join(pieces), np.uint8)
        row = np.repeat(np.arange(len(n)), n)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        at = inside + np.repeat(np.cumsum(n + LENGTH - 1) - n - LENGTH + 1, n)
        # Windows that are alone can be told by a hash; the others are put in suffix order.
        windows = sliding_window_view(text, LENGTH)
        mark = marks(windows, at, (0, 31, 62, 92))
        order = np.argsort(mark, kind="stable")
        same = mark[order[1:]] == mark[order[:-1]]
        some = np.sort(order[np.append(same, False) | np.append(False, same)])
        if len(some):
            suffixes = np.ascontiguousarray(windows[at[some]]).view(f"S{LENGTH}").ravel()
            order = np.argsort(suffixes, kind="stable")  # equal ones stay in the order of the corpus
            later = some[order[1:][suffixes[order[1:]] == suffixes[order[:-1]]]]
            later.sort()
            first = np.append(True, (later[1:] != later[:-1] + 1) | (row[later[1:]] != row[later[:-1]]))[:len(later)]
            last = np.append(first[1:], True)[:len(later)]
            cut.append((doc[row[later[first]]], start[row[later[first]]] + inside[later[first]],
                        start[row[later[last]]] + inside[later[last]] + LENGTH))
    return [pa.array(np.concatenate(x), pa.int64()) for x in zip(*cut)]


def marks(windows: np.ndarray, at: np.ndarray, places: tuple[int, ...], seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the windows at ``at``, by the eight bytes at each of some places."""
    mark = np.full(len(at), seed, np.uint64)
    for k in reversed(places):
        mark = mixed(mark ^ windows[at, k:k + 8].copy().view(np.uint64).ravel())
    return mark


def _windows(group_bytes: int):
    """Every window of the heavy groups by itself, with 128 bits of hash over all its bytes."""
    places = (*range(0, LENGTH - 8, 8), LENGTH - 8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, heavy in by_weight(batches, group_bytes):
            rows = rows.filter(pc.is_valid(rows.column("piece"))) if heavy else rows.slice(0, 0)
            for doc, start, piece in zip(*(rows.column(c).to_pylist() for c in ("doc", "start", "piece"))):
                windows = sliding_window_view(np.frombuffer(piece, np.uint8), LENGTH)
                at = np.arange(len(windows))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), doc)), pa.array(start + at), *(
                    pa.array(signed(marks(windows, at, places, seed))) for seed in (1, 2))], names=["doc", "start", "a", "b"])
    return run


def merged(starts: list[int], ends: list[int]) -> list[list[int]]:
    """Overlapping or touching spans as one."""
    out: list[list[int]] = []
    for a, b in sorted(zip(starts, ends)):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def remove_repeats(docs: DataFrame, doc: str = "doc_id", text: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(doc, n_bytes, n_removed, n_spans, kept)``: each text without what occurred earlier.

    A byte goes if it lies in a 100-byte string that also starts earlier: in a smaller
    ``doc``, or earlier in the same text.  ``doc`` is a unique long; rows without it are left out.  ``kept`` is binary, as
    a cut may fall inside a character.  Null texts count as empty; texts under 100 bytes stay.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both joins below read one exchange of the texts.
    rows = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text")).where("doc IS NOT NULL")
    # What is known to repeat needn't meet the others: it is dealt by document, so no hash is hot.
    place = F.when(F.col("run") % 2 == 1, F.xxhash64("doc", "run")).otherwise(F.col("hash"))
    runs = (rows.mapInArrow(_hashed, "hash long, doc long, run long").repartition(parts, place)
            .sortWithinPartitions("hash").mapInArrow(_repeated, "hash long, doc long, run long"))
    runs = runs.groupBy("doc").agg(F.collect_list(F.struct("hash", "run")).alias("runs"))
    pieces = (rows.join(runs.hint("shuffle_hash"), "doc")
              .mapInArrow(_pieces, "hash long, doc long, start long, n int, piece binary"))
    # Both functions read one exchange of the pieces.
    pieces = pieces.repartition(parts, "hash").sortWithinPartitions("hash")
    cut = pieces.mapInArrow(_cut(group_bytes), "doc long, start long, end long")
    single = pieces.mapInArrow(_windows(group_bytes), "doc long, start long, a long, b long")
    copy = F.row_number().over(Window.partitionBy("a", "b").orderBy("doc", "start"))
    later = single.withColumn("copy", copy).where("copy > 1").select("doc", "start", (F.col("start") + LENGTH).alias("end"))
    cut = cut.unionByName(later)
    cut = cut.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    schema = T.StructType([T.StructField(doc, T.LongType()), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                           T.StructField("kept", T.BinaryType())])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for i, data, starts, ends in zip(batch.column("doc").to_pylist(), utf8(batch.column("text")),
                                             batch.column("starts").to_pylist(), batch.column("ends").to_pylist()):
                data, spans = data or b"", merged(starts or [], ends or [])
                bounds = [0, *(x for span in spans for x in span), len(data)]
                out.append((i, len(data), sum(b - a for a, b in spans), len(spans),
                            b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=schema.names)

    return rows.join(cut.hint("shuffle_hash"), "doc", "left").mapInArrow(kept, schema)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once later copies of 100-byte strings are gone."""
    rows = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def removed_by_brute_force(texts: list[bytes]) -> list[list[list[int]]]:
    """The same spans for a few texts in memory, window by window."""
    seen, out = set(), []
    for text in texts:
        starts = []
        for i in range(len(text) - LENGTH + 1):
            window = hashlib.blake2b(text[i:i + LENGTH]).digest()
            if window in seen:
                starts.append(i)
            seen.add(window)
        out.append(merged(starts, [s + LENGTH for s in starts]))
    return out
