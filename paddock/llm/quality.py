"""Text quality without labels: heuristics vote, expectation-maximisation weighs them, a scorer learns.

Every heuristic votes good, bad or nothing on each text.  How often each combination of
votes occurs in the whole corpus is counted; from these counts alone, at most
3 ** heuristics of them, the heuristics' accuracies are estimated.  The resulting
probabilities label a bounded sample (``training_rows``), on which a linear scorer over
hashed character n-grams is fitted.  It scores every text in one pass.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.llm.language import BUCKETS, counts
from paddock.llm.shared import utf8

TRAINING_ROWS = 8000
LETTERS = bytes(b for b in range(256) if chr(b).isascii() and chr(b).isalpha() or b > 127)
UPPER = bytes(range(65, 91))
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
PLAIN = LETTERS + b" \n\t.,;:'\"-?()"


def votes(text: bytes | None) -> str:
    """One character for each heuristic: ``+`` good, ``-`` bad, ``0`` no opinion."""
    text = text or b""
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    if not words:
        return "--------"
    n, letters = len(words), len(text) - len(text.translate(None, LETTERS))
    ends = sum(w[-1] in b".,;:?" for w in words) / n

    def vote(good: bool, bad: bool) -> str:
        return "-" if bad else "+" if good else "0"

    odd = len(text.translate(None, PLAIN)) / len(text)
    size = letters / n
    repeated = 1 - len(set(lines)) / len(lines)
    distinct = len(set(words)) / n
    short = sum(len(w) <= 3 for w in words) / n
    bare = sum(not w.translate(None, MARKS) for w in words) / n
    capitals = (len(text) - len(text.translate(None, UPPER))) / max(letters, 1)
    return "".join((vote(odd < 0.02, odd > 0.08), vote(3 < size < 9, size < 2 or size > 12),
                    vote(len(lines) > 2 and repeated < 0.1, repeated > 0.3),
                    vote(n >= 20 and 0.03 < ends < 0.4, n >= 20 and (ends < 0.01 or ends > 0.6)),
                    vote(n >= 50 and distinct > 0.35, n >= 20 and distinct < 0.25),
                    vote(short > 0.2, n >= 20 and short < 0.08), vote(capitals < 0.15, capitals > 0.4),
                    vote(bare < 0.02, bare > 0.1)))


def posteriors(found: dict[str, int], steps: int = 50) -> dict[str, float]:
    """The probability that a text with these votes is good, by expectation-maximisation.

    Starts from the majority of the votes; each heuristic has its own chance of voting well
    for good and for bad texts.  Having no opinion tells nothing.
    """
    patterns = list(found)
    if not patterns:
        return {}
    weight = np.array([found[p] for p in patterns], float)
    cast = np.array([["-0+".index(c) for c in p] for p in patterns])
    one_hot = np.eye(3)[cast][:, :, [0, 2]]  # patterns x heuristics x (bad, good)
    good = 1 / (1 + np.exp(-(cast - 1).sum(1)))
    for _ in range(steps):
        logs = []
        for share in (1 - good, good):
            chance = np.einsum("p,phv->hv", share * weight, one_hot) + 1
            chance /= chance.sum(1, keepdims=True)
            logs.append(np.log((share @ weight + 1) / (weight.sum() + 2)) + np.einsum("phv,hv->p", one_hot, np.log(chance)))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return dict(zip(patterns, good.tolist()))


def _features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    buckets, found = counts((text or b"").decode("utf-8", "replace"))
    values = np.log1p(found)
    return buckets, values / max(float(np.sqrt(values @ values)), 1e-9)


def fit(texts: list[bytes | None], good: list[float], epochs: int = 3, rate: float = 1.0, seed: int = 3) -> np.ndarray:
    """Weights of a logistic scorer for texts labelled with probabilities; the last is the constant."""
    weights, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-3)
    rows = [(np.append(b, BUCKETS), np.append(v, 0.3)) for b, v in map(_features, texts)]
    for i in np.random.default_rng(seed).permutation(np.tile(np.arange(len(rows)), epochs)).tolist():
        buckets, values = rows[i]
        step = (1 / (1 + np.exp(-np.clip(values @ weights[buckets], -30, 30))) - good[i]) * values
        seen[buckets] += step * step
        weights[buckets] -= rate * step / np.sqrt(seen[buckets] + 1e-2)
    return weights


def score_quality(docs: DataFrame, text: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``keep`` (at least one half).

    Null texts and texts without words have quality 0.  Existing columns of these names are
    replaced.  The training sample is chosen by text, so a rerun learns the same.
    """
    rows = docs.select(F.col(text).alias("text"))

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(votes(t) for batch in batches for t in utf8(batch.column("text")))
        yield pa.RecordBatch.from_pydict({"votes": list(found), "n": list(found.values())})

    found = rows.mapInArrow(count_votes, "votes string, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    chance = posteriors({r["votes"]: r["n"] for r in found})
    total = max(sum(r["n"] for r in found), 1)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sorted(t for batch in batches for t in utf8(batch.column("text")) if t is not None)
        weights = fit(texts, [chance[votes(t)] for t in texts])
        yield pa.RecordBatch.from_pydict({"weights": [weights.astype(np.float32).tobytes()]})

    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 <= training_rows / total)
    model = sample.repartition(1).mapInArrow(train, "weights binary").first()
    weights = docs.sparkSession.sparkContext.broadcast(np.frombuffer(model["weights"], np.float32))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        w, out = weights.value, []
        for value in utf8(pa.array(texts, pa.string())):
            buckets, values = _features(value)
            out.append(1 / (1 + np.exp(-np.clip(values @ w[buckets] + 0.3 * w[-1], -30, 30))) if value and value.strip() else 0.0)
        return pd.Series(out, dtype="float64")

    return docs.drop("quality", "keep").withColumn("quality", scored(F.col(text))).withColumn("keep", F.col("quality") >= 0.5)


def run_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
