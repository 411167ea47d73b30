"""Block and allow rules for URLs, matched all at once by a bit-parallel automaton.

Every rule becomes a wildcard pattern over ``host + path``.  All patterns lie side by
side in one row of bits, as many 64-bit words as they need; each byte of the URLs moves
every pattern on with a shift and a mask (Shift-And), for a whole column of URLs at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F


class Rule(NamedTuple):
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
URLS_AT_ONCE = 4096


class GlobAutomaton:
    """Anchored patterns of literal bytes and ``*``, which stands for any bytes but ``/``.

    A pattern matches when it has been read in full; what follows in the text is free.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        steps, self.starts, self.ends = [], [], []
        for pattern in patterns:
            self.starts.append(len(steps))
            steps.append(None)  # the state before the first byte
            loops = {len(steps) - 1} if pattern.startswith("*") else set()
            for part in pattern.lstrip("*").encode():
                if part == ord("*"):
                    loops.add(len(steps) - 1)
                else:
                    steps.append(part)
            self.ends.append(len(steps) - 1)
            steps[self.starts[-1]] = loops
        words = len(steps) // 64 + 1
        self.move, self.stay = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        for i, step in enumerate(steps):
            bit = np.uint64(1 << i % 64)
            if isinstance(step, set):
                for k in step:
                    self.stay[:, k // 64] |= np.uint64(1 << k % 64)
            else:
                self.move[step, i // 64] |= bit
        self.stay[ord("/")] = 0
        self.first = self._bits(self.starts, words)
        self.last = self._bits(self.ends, words)

    @staticmethod
    def _bits(places: Sequence[int], words: int) -> np.ndarray:
        out = np.zeros(words, np.uint64)
        for i in places:
            out[i // 64] |= np.uint64(1 << i % 64)
        return out

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """For each text and pattern, whether the text starts with a match."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        data, offset = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes
        state = np.tile(self.first, (len(texts), 1))
        found = state & self.last
        live = len(texts)
        for at in range(int(sizes.max(initial=0))):
            while live and sizes[order[live - 1]] <= at:
                live -= 1
            rows = order[:live]
            byte, now = data[offset[rows] + at], state[rows]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[rows] = now = (moved & self.move[byte]) | (now & self.stay[byte])
            found[rows] |= now & self.last
        return np.stack([found[:, e // 64] >> np.uint64(e % 64) & np.uint64(1) for e in self.ends], 1).astype(bool)


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = "allow",
                url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``verdict``.

    A URL that is null or has no ``://`` has an empty host and path; no rule fits it and it
    gets the ``default`` verdict.  Of equally long rules the first listed wins.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([p for r in ranked for p in (r.name, f"*.{r.name}")]) if ranked else None

    @F.pandas_udf("int")
    def fitting(texts: pd.Series) -> pd.Series:
        out = np.full(len(texts), -1)
        for at in range(0, len(texts), URLS_AT_ONCE) if ranked else ():
            hit = automaton.matches([t.encode() for t in texts[at:at + URLS_AT_ONCE]])
            hit = hit[:, ::2] | hit[:, 1::2]
            out[at:at + URLS_AT_ONCE] = np.where(hit.any(1), hit.argmax(1), -1)
        return pd.Series(out)

    names = F.array(*[F.lit(r.name) for r in ranked]).cast("array<string>")
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked]).cast("array<string>")
    rows = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    rows = rows.withColumn("_fit", fitting(F.concat("host", "path")))
    return rows.withColumns({"rule": F.get(names, F.col("_fit")),
                             "verdict": F.coalesce(F.get(verdicts, F.col("_fit")), F.lit(default))}).drop("_fit")


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
