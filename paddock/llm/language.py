"""Language identification: sparse multinomial logistic regression on character n-grams.

The model is fitted on a bounded sample of labelled texts (``training_rows``) by
follow-the-regularised-leader with elastic-net penalties, then calibrated with one
temperature.  Predicting is one pass over whole texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BUCKETS = 1 << 14
TRAINING_ROWS = 8000
UNKNOWN = "und"
FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages, scaled by inverse document frequency
    idf: np.ndarray
    temperature: float

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without any letter."""
        text = (text or b"").decode("utf-8", "replace").lower()
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        buckets, values = features(text, self.idf)
        logits = values @ self.weights[buckets] / self.temperature
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the text's 1-, 2- and 3-grams of characters, and how often each occurs."""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    grams, total = [], np.zeros(len(chars), np.uint32)
    for n, factor in enumerate(FACTORS):
        total = total[:len(chars) - n] + chars[n:] * np.uint32(factor)
        grams.append((total * np.uint32(2654435761)) >> np.uint32(18))
        if len(chars) <= n + 1:
            break
    found = np.bincount(np.concatenate(grams), minlength=BUCKETS)
    buckets = np.flatnonzero(found)
    return buckets, found[buckets]


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF values of unit length."""
    buckets, found = counts(text)
    values = np.log1p(found) * idf[buckets]
    return buckets, values / max(float(np.sqrt(values @ values)), 1e-9)


def fit(texts: list[str], labels: list[str], epochs: int = 2, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 0.05, l2: float = 0.05, seed: int = 7) -> LanguageModel:
    """Fit on texts in memory; a fifth of them is kept apart to find the temperature."""
    languages = sorted(set(labels))
    answer = np.array([languages.index(x) for x in labels], np.int64)
    seen, rows = np.zeros(BUCKETS), []
    for text in texts:
        buckets, found = counts(text.lower())
        seen[buckets] += 1
        rows.append((buckets.astype(np.uint16), np.log1p(found, dtype=np.float32)))
    idf = np.log((1 + len(texts)) / (1 + seen)) + 1
    for buckets, values in rows:
        values *= idf[buckets]
        values /= max(float(np.sqrt(values @ values)), 1e-9)
    order = np.random.default_rng(seed).permutation(len(rows))
    held, used = (order[:len(rows) // 5], order[len(rows) // 5:]) if len(rows) >= 10 else (order, order)
    z, n = np.zeros((BUCKETS, len(languages))), np.zeros((BUCKETS, len(languages)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for i in used:
            buckets, values = rows[i]
            zi, ni = z[buckets], n[buckets]
            w = weights(zi, ni)
            logits = values @ w
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[answer[i]] -= 1
            step = np.outer(values, error)
            more = ni + step * step
            z[buckets] = zi + step - (np.sqrt(more) - np.sqrt(ni)) / alpha * w
            n[buckets] = more
    w = weights(z, n)
    logits = np.stack([rows[i][1] @ w[rows[i][0]] for i in held]) if len(held) else np.zeros((0, len(languages)))
    return LanguageModel(languages, w, idf, _temperature(logits, answer[held]))


def _temperature(logits: np.ndarray, answer: np.ndarray) -> float:
    """The divisor of the logits that makes the held-back answers likeliest."""
    best, least = 1.0, np.inf
    for t in np.geomspace(0.05, 5, 60) if len(answer) else ():
        scaled = logits / t
        top = scaled.max(1)
        loss = (np.log(np.exp(scaled - top[:, None]).sum(1)) + top - scaled[np.arange(len(answer)), answer]).mean()
        if loss < least - 1e-6:
            best, least = float(t), loss
    return best


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on about ``training_rows`` of the labelled texts, dealt evenly over the languages.

    Rows without text or language are left out.  The choice depends on the texts alone, so
    a rerun trains on the same rows in the same order.  One task fits the model; the bound keeps it small.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    found = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not found:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(BUCKETS), 1.0)
    share = {k: min(1.0, training_rows / len(found) / n) for k, n in found.items()}
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    limit = F.try_element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.col("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()))
        model = fit([t for t, _ in rows], [x for _, x in rows])
        yield pa.RecordBatch.from_pydict({"languages": [model.languages], "temperature": [model.temperature],
                                          "weights": [model.weights.astype(np.float32).tobytes()],
                                          "idf": [model.idf.astype(np.float32).tobytes()]})

    schema = "languages array<string>, temperature double, weights binary, idf binary"
    model = rows.where(part <= limit).repartition(1).mapInArrow(run, schema).first()
    weights = np.frombuffer(model["weights"], np.float32).reshape(BUCKETS, -1)
    return LanguageModel(list(model["languages"]), weights, np.frombuffer(model["idf"], np.float32), model["temperature"])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the calibrated probability of that language.

    A text that is null, empty or without any letter gets ``und`` and score 0.  Existing
    columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        predict = shared.value.predict
        found = [predict(t.as_buffer().to_pybytes() if t.is_valid else None) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64())],
                                          names=["lang_pred", "score"])

    docs = docs.drop("lang_pred", "score").withColumn("_guess", predicted(F.col(text)))
    return docs.withColumns({"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")}).drop("_guess")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
