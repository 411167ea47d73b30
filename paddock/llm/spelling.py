"""Grouping spelling variants: rare words that are one edit away from a much more frequent one.

Two words that differ by one letter agree in the first half of the shorter one or in the
rest of it, so words meet under these halves.  The words under one half form a sorted
list, and each of them is compared with the list by the rows of an edit matrix, of which
only the three cells around the diagonal matter.  Neighbours in the list share a prefix,
and with it the rows of that prefix: a row is computed once for the whole range of words
that share it, and a range is skipped as soon as its prefix is more than one edit away.
The words under the other half are written backwards first.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paddock.llm.shared import meeting_places, stored, whole_groups

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
LEAST_LETTERS = 7
LEAST_COUNT = 2
FACTOR = 10  # a form is at least so many times as frequent as its variant
LIST_WORDS = 20_000  # a longer list is split


def count_words(docs: DataFrame, text: str = "text", letters: str = LETTERS, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: how often each word of enough letters occurs in all texts; only A-Z is set in lower case.

    Null texts have no words.
    """
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"({letters})"))).alias("word"))
    words = words.where(F.length("word") >= least_letters).select(F.translate("word", ascii_uppercase, ascii_lowercase).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def letters_of(words: list[str], width: int) -> np.ndarray:
    """One row of code points for each word, with zeros after its end."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def near_pairs(letters: np.ndarray, length: np.ndarray, place: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of words in the same place that are one edit apart and of which one has the least length.

    Rows are sorted by place and then by word; lengths are the least or one more, and the
    words of a place agree in their ``shared`` first letters.
    """
    size, least = len(letters), letters.shape[1] - 2
    differ = letters[1:] != letters[:-1]
    prefix = np.where(place[1:] == place[:-1], differ.argmax(1), -1)  # letters shared with the word before
    prefix = np.append(-1, prefix)
    starts = np.flatnonzero(prefix < 0)
    first = np.repeat(starts, np.diff(np.append(starts, size)))
    last = np.repeat(np.append(starts[1:], size), np.diff(np.append(starts, size)))
    # For word i and the words first..last, which share a prefix of ``depth`` letters: its edits to
    # the beginnings of word i of one letter less, as many, and one more.
    i, below, same, above = np.arange(size), *(np.full(size, e, np.uint8) for e in (1, 0, 1))
    found = []
    for depth in range(shared, least + 2):
        if depth >= least:
            # The list's words of this length end here, each the first of its range.
            edits = np.where(length[i] == depth, same, np.where(length[i] > depth, above, below))
            hit = (edits == 1) & (length[first] == depth) & ((length[i] == least) | (depth == least))
            found.append((i[hit], first[hit]))
            if depth > least:
                break
        heads = np.flatnonzero(prefix <= depth)  # where a prefix of one letter more begins
        before = np.searchsorted(heads, np.arange(size + 1))
        parts = before[last] - before[first]
        row = np.repeat(np.arange(len(i)), parts)
        head = before[first][row] + np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        i, below, same, above = i[row], below[row], same[row], above[row]
        first, last = heads[head], np.append(heads, size)[head + 1]
        letter = letters[first, depth]
        new_below = np.minimum(below + (letter != letters[i, depth - 1]), same + 1)
        new_same = np.minimum(np.minimum(same + (letter != letters[i, depth]), above + 1), new_below + 1)
        new_above = np.minimum(above + (letter != letters[i, depth + 1]), new_same + 1)
        alive = (letter > 0) & (np.minimum(np.minimum(new_below, new_same), new_above) <= 1)
        i, first, last = i[alive], first[alive], last[alive]
        below, same, above = (x[alive].astype(np.uint8) for x in (new_below, new_same, new_above))
    return tuple(np.concatenate(x) for x in zip(*found))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word in each place: how many near words it has there, and the most frequent of them."""
    for batch in whole_groups(batches, "place"):
        words, n = np.array(batch.column("word").to_pylist(), object), batch.column("n").to_numpy()
        place, block, least = (batch.column(c).to_numpy() for c in ("place", "block", "least"))
        back, same = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("back", "same"))
        for kind in np.unique(2 * least + back):
            rows, size = np.flatnonzero(2 * least + back == kind), int(kind) // 2
            if len(rows) < 2:
                continue
            spelt = [w[::-1] for w in words[rows]] if kind % 2 else words[rows].tolist()
            order = np.lexsort((np.array(spelt), place[rows]))
            rows, letters = rows[order], letters_of(spelt, size + 2)[order]
            length = (letters > 0).sum(1)
            a, b = near_pairs(letters, length, place[rows], size - size // 2 if kind % 2 else size // 2)
            # Equal hashes of different halves, pairs that meet in other places too.
            half = size - size // 2 if kind % 2 else size // 2
            keep = (letters[a, :half] == letters[b, :half]).all(1) & (same[rows[a]] | (block[rows[a]] != block[rows[b]]))
            if kind % 2:
                fore = np.arange(1, size // 2 + 1)
                keep &= (letters[a[:, None], length[a, None] - fore] != letters[b[:, None], length[b, None] - fore]).any(1)
            a, b = rows[a[keep]], rows[b[keep]]
            if len(a):
                order = np.lexsort((words[b].astype(str), -n[b], a))
                a, b = a[order], b[order]
                starts = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(words[a[starts]], pa.string()), pa.array(np.diff(np.append(starts, len(a)))),
                    pa.array(-n[b[starts]]), pa.array(words[b[starts]], pa.string())], names=["word", "n_near", "less", "near"])


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """``(word, n_near, form, form_n)``: the number of words one edit away, and the most frequent one.

    Of equally frequent ones it is the first in code-point order.  Words without any are left out.
    """
    # A pair is looked for where its shorter word's length is the least.
    rows = words.withColumn("least", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    half = F.floor(F.col("least") / 2).cast("int")
    rows = rows.withColumn("back", F.explode(F.array(F.lit(False), F.lit(True))))
    key = F.when(F.col("back"), F.expr("right(word, least - least div 2)")).otherwise(F.col("word").substr(F.lit(1), half))
    rows = rows.withColumn("list", F.xxhash64("least", "back", key))
    places = meeting_places(rows, "list", "word", F.lit(1), list_words)
    found = (places.select("word", "n", "least", "back", "place", "block", "same").repartition("place")
             .sortWithinPartitions("place").mapInArrow(_compared, "word string, n_near long, less long, near string"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    return found.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``forms(word, form)`` -> ``(word, root)``: follow the forms to the last; each step doubles the distance."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
    return roots.drop("moved")


def spelling_variants(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """``words(word, n)`` -> ``(word, form, root, n, n_near, form_n)`` for every word.

    A word's ``form`` is the most frequent word one inserted, deleted or replaced letter
    away, if it occurs at least ``factor`` times as often; else it is null and the word is its
    own ``root``.  The root of a variant is its form's root.  Words must be distinct.
    """
    words = stored(words.select("word", "n"))
    near = words.join(near_words(words), "word", "left")
    variant = F.col("form_n") >= factor * F.col("n")
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                              F.when(variant, F.col("form")).alias("form"), F.when(variant, F.col("form_n")).alias("form_n")))
    roots = last_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
