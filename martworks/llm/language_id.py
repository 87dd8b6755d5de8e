"""Language identification by averaged subword embeddings.

Every run of one to three characters has an embedding, found by hash.  A text is
the average of its runs' embeddings, and a linear softmax turns that into language
probabilities.  Both layers are trained together by stochastic gradient descent on
a bounded sample of labelled documents.  A temperature makes the probabilities match
the accuracy on sampled documents set aside, and the score below which most answers
were wrong there becomes the limit for rejection.

For prediction the two layers collapse into one weight per run and language, so whole
texts are scored in one pass of vectorised look-ups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_documents
from martworks.llm.words import WordMemory, small_batches
from martworks.operators.topk import top_k_per_group

BUCKETS, WIDTH, LONGEST_RUN = 8192, 16, 3
# Labelled documents that training reads in all, shared evenly among the languages.
SAMPLE = 2400
UNKNOWN = "und"
# How often a text has the runs of a bucket; a short text has few buckets.
_COUNT = np.dtype([("bucket", "<u2"), ("n", "<u4")])
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def run_counts(text: str) -> np.ndarray:
    """How often each bucket's character runs occur in the whole text, in lower case."""
    counts = np.zeros(BUCKETS, np.int64)
    text = f" {text.lower()} "
    for start in range(0, len(text), 1_000_000):
        codes = np.frombuffer(text[start:start + 1_000_000 + LONGEST_RUN - 1].encode("utf-32-le", "replace"), np.uint32)
        total = np.zeros(len(codes), np.uint32)
        for i in range(min(LONGEST_RUN, len(codes))):
            total = total[:len(codes) - i] * np.uint32(0x01000193) + codes[i:] * _MULTIPLIERS[i]
            counts += np.bincount((total ^ total >> np.uint32(15)) * _MULTIPLIERS[0] >> np.uint32(19), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Languages, the weight of each bucket for each, and the score below which an answer is rejected."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    reject_below: float

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages:
            return UNKNOWN, 0.0
        counts = run_counts(text)
        chances = softmax(counts @ self.weights / counts.sum() + self.bias)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def train(counts: np.ndarray, labels: list[str], epochs: int = 40, rate: float = 0.2, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax by gradient descent; every fifth text calibrates instead.

    ``counts`` has a row per text and is scaled in place, as it may fill much of a task's memory.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 0.0)
    target = np.eye(len(languages), dtype=np.float32)[[languages.index(x) for x in labels]]
    # average of the runs; the factor keeps the steps of rare and frequent runs in range
    x = counts
    x *= np.float32(30) / np.maximum(x.sum(axis=1, keepdims=True), 1)
    random = np.random.default_rng(seed)
    embed = random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    out, bias = random.normal(0, 0.1, (WIDTH, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    aside = np.arange(len(x)) % 5 == 4
    learn = np.flatnonzero(~aside)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(learn), max(1, len(learn) // 32)):
            hidden = x[batch] @ embed
            error = (softmax(hidden @ out + bias) - target[batch]) / len(batch)
            back = error @ out.T
            out -= step * (hidden.T @ error)
            bias -= step * error.sum(axis=0)
            embed -= step * (x[batch].T @ back)
    held = aside if aside.any() else ~aside
    logits, truth = x[held] @ embed @ out + bias, target[held].argmax(axis=1)

    def loss(heat: float) -> float:
        return -np.log(softmax(logits / heat)[np.arange(len(truth)), truth] + 1e-9).mean()

    heat = min((0.25 * 1.25**i for i in range(16)), key=loss)
    chances = softmax(logits / heat)
    order = np.argsort(chances.max(axis=1))
    wrong = np.cumsum(chances.argmax(axis=1)[order] != truth[order])
    mostly_wrong = np.flatnonzero(2 * wrong > np.arange(1, len(order) + 1))
    limit = float(chances.max(axis=1)[order[mostly_wrong[-1]]]) + 1e-9 if len(mostly_wrong) else 0.0
    limit = min(limit, 0.5)      # an answer that is more likely right than wrong stands
    return LanguageModel(languages, (embed @ out * (30 / heat)).astype(np.float64), (bias / heat).astype(np.float64), limit)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        counts = []
        for found in map(run_counts, batch.column("text").to_pylist()):
            few = np.zeros(np.count_nonzero(found), _COUNT)
            few["bucket"], few["n"] = np.flatnonzero(found), found[found > 0]
            counts.append(few.tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), pa.array(counts, pa.binary())],
                                         ["lang", "place", "counts"])


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on the whole sample, in an order that doesn't depend on how it arrived."""
    WordMemory.forget()
    sample = pa.Table.from_batches(batches, pa.schema([("lang", pa.string()), ("place", pa.int64()), ("counts", pa.binary())]))
    sample = sample.sort_by([("place", "ascending"), ("lang", "ascending"), ("counts", "ascending")])
    counts = np.zeros((len(sample), BUCKETS), np.float32)
    for row, text in zip(counts, sample["counts"]):
        few = np.frombuffer(text.as_buffer(), _COUNT)
        row[few["bucket"]] = few["n"]
    model = train(counts, sample["lang"].to_pylist())
    fields = ([model.languages], [model.weights.tobytes()], [model.bias.tobytes()], [model.reject_below])
    kinds = (pa.list_(pa.string()), pa.binary(), pa.binary(), pa.float64())
    yield pa.RecordBatch.from_arrays([pa.array(f, k) for f, k in zip(fields, kinds)],
                                     ["languages", "weights", "bias", "reject_below"])


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``sample`` documents, as many per language, drawn by a hash of the id.

    Rows without a label or without a letter in the text teach nothing.  One task trains on
    the sample, whose size is bounded; only the weights come to the driver.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("doc_id", "lang")
    each = max(1, sample // max(1, labelled.select("lang").distinct().count()))
    chosen = top_k_per_group(labelled.distinct(), ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")], each, "place")
    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    fitted = (rows.filter(has_letter(F.col("text"))).select("lang", "place", "text")
              .mapInArrow(_counted, "lang string, place long, counts binary").repartition(1)
              .mapInArrow(_fitted, "languages array<string>, weights binary, bias binary, reject_below double").first())
    if fitted is None or not fitted.languages:
        return train(np.zeros((0, BUCKETS), np.float32), [])
    weights = np.frombuffer(fitted.weights).reshape(BUCKETS, len(fitted.languages))
    return LanguageModel(list(fitted.languages), weights, np.frombuffer(fitted.bias), fitted.reject_below)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _answers(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        WordMemory.forget()
        for batch in small_batches(batches):
            texts, letters = batch.column("text").to_pylist(), batch.column("letters").to_pylist()
            found = [model.predict(t) if known else (UNKNOWN, 0.0) for t, known in zip(texts, letters)]
            languages, scores = zip(*found)
            rejected = [x == UNKNOWN or s < model.reject_below for x, s in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())], ["doc_id", "lang_pred", "score", "rejected"])
    return answer


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each document's whole text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0, and rejected;
    so is every text if the model has seen no labels.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter(F.col("text")).alias("letters")
                       ).mapInArrow(_answers(model), "doc_id long, lang_pred string, score double, rejected boolean")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that are not held out."""
    docs = read_documents(spark, source_dir)
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
