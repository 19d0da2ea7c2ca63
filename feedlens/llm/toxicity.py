"""Toxicity by multiple-instance learning.

Labels exist for documents only, while the offence sits in single sentences.  Every
sentence gets a probability from a logistic model of its words and word beginnings, and
a document is toxic with the noisy-or of its sentences: ``1 - prod(1 - p)``.  Training
follows the gradient of the document labels through the noisy-or, so the model learns
which sentences were to blame and can point at them.

A long document is no more likely to be toxic than a short one, so a sentence starts from
lower odds the more sentences its document has.  However many harmless sentences a text
holds, together they add no more than a single one would.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import WHITE, hash_words, steps, text_bytes
from feedlens.sources.sizing import broadcast_if_small

#: Labelled documents in the training sample.  Those beyond so many characters are taken
#: in, shortest first, while the sample has no more than ``SAMPLE_CHARS``.
TRAINING_DOCUMENTS = 8_000
LONG_CHARS = 50_000
SAMPLE_CHARS = 64_000_000
#: Hashed features, and standard deviations by which the share of toxic documents among
#: those with a feature has to depart from the overall share for the feature to count.
FEATURES = 1 << 20
LEAST_DEVIATION = 3.0
PREFIXES = (4, 5, 6)
ROUNDS = 150
#: Log-odds, before training, of the only sentence of a document: most are harmless.
START_BIAS = -5.0

#: Bytes that end a word, and those that end a sentence.
BREAKS = WHITE.copy()
BREAKS[np.frombuffer(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)] = True
SENTENCE_ENDS = np.zeros(256, dtype=bool)
SENTENCE_ENDS[np.frombuffer(b".!?\n", np.uint8)] = True


class Model(NamedTuple):
    """Weight of each hashed feature and the bias of a document's only sentence."""

    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Features of a text column by sentence: ``features[i]`` belongs to sentence
    ``owner[i]``, sentence ``s`` to row ``rows[s]`` and its first word starts at byte
    ``starts[s]`` of the column."""

    features: np.ndarray
    owner: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


def sentences(text: pa.Array) -> Sentences:
    """Cut a text column into sentences and hash their words and word beginnings."""
    words = hash_words(text, BREAKS, PREFIXES)
    raw, _ = text_bytes(text)
    number = np.cumsum(SENTENCE_ENDS[raw], dtype=np.int64)[words.starts]
    new = np.ones(len(number), dtype=bool)
    new[1:] = (number[1:] != number[:-1]) | (words.rows[1:] != words.rows[:-1])
    owner, first = np.cumsum(new) - 1, np.flatnonzero(new)
    features, owners = [words.hashes], [owner]
    for begun in words.prefixes.values():
        there = begun != 0
        features.append(begun[there])
        owners.append(owner[there])
    return Sentences((np.concatenate(features) % np.uint64(FEATURES)).astype(np.int32),
                     np.concatenate(owners), words.rows[first], words.starts[first])


def _length_odds(rows: np.ndarray) -> np.ndarray:
    """Logarithm of the number of sentences in the document of each sentence."""
    return np.log(np.bincount(rows))[rows] if len(rows) else np.zeros(0)


def fit(parts: list[Sentences], toxic: np.ndarray) -> Model:
    """Train on sentences of documents with labels 0 or 1 (``toxic[row]``).

    Each part holds whole documents, whose rows are numbered on from part to part.  Only the
    features that count are looked at for all parts together, as they are few.  Features that
    occur in toxic and in other documents alike stay at weight 0.
    """
    n = len(toxic)
    within, in_toxic = np.zeros(FEATURES, np.int64), np.zeros(FEATURES)
    for part in parts:
        pairs = np.unique(part.features.astype(np.int64) * n + part.rows[part.owner])
        within += np.bincount(pairs // max(n, 1), minlength=FEATURES)
        in_toxic += np.bincount(pairs // max(n, 1), toxic[pairs % max(n, 1)], FEATURES)
    share = toxic.mean() if n else 0.0
    kept = (np.abs(in_toxic - share * within)
            >= LEAST_DEVIATION * np.sqrt(share * (1 - share) * within + 1))
    number = np.cumsum(kept) - 1
    features, owners, before = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for part in parts:
        there = np.flatnonzero(kept[part.features])
        there = there[np.argsort(part.owner[there], kind="stable")]
        features.append(number[part.features[there]])
        owners.append(part.owner[there].astype(np.int64) + before)
        before += len(part.rows)
    feature, owner = np.concatenate(features), np.concatenate(owners)
    rows = np.concatenate([np.zeros(0, np.int64), *(part.rows for part in parts)])
    size = int(kept.sum())
    length = _length_odds(rows)
    # The last weight is the bias.
    weights = np.zeros(size + 1)
    weights[-1] = START_BIAS
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for k in range(1, ROUNDS + 1):
        z = np.bincount(owner, weights[feature], len(rows)) + weights[-1] - length
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(-np.bincount(rows, np.logaddexp(0, z), n))
        blame = np.where(toxic > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)[rows] * p
        slope = np.append(np.bincount(feature, blame[owner], size), blame.sum()) / max(n, 1)
        slope[:-1] += 1e-5 * weights[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope**2 - square)
        weights -= 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.999**k)) + 1e-8)
    full = np.zeros(FEATURES, np.float32)
    full[kept] = weights[:-1]
    return Model(full, float(weights[-1]))


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on the one bounded partition, shortest texts first, and return the model."""
    parts, labels, rows_before, chars = [], [], 0, 0
    for batch in batches:
        sizes = batch.column("chars").to_numpy()
        within = (sizes <= LONG_CHARS) | (chars + np.cumsum(sizes) <= SAMPLE_CHARS)
        chars += int(sizes.sum())
        for part in steps(batch.filter(pa.array(within))):
            found = sentences(part.column("text"))
            parts.append(found._replace(owner=found.owner.astype(np.int32), rows=found.rows + rows_before))
            labels.append(part.column("toxic").to_numpy(zero_copy_only=False))
            rows_before += part.num_rows
    model = fit(parts, np.concatenate(labels) if labels else np.zeros(0))
    yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})


def train(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
          limit: int = TRAINING_DOCUMENTS) -> Model:
    """Fit on at most ``limit`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; rows whose label is not 0 or 1 are left
    out, and so are those for which ``usable``, a condition on ``doc_id``, fails.
    Without such labels nothing is toxic.  Long documents are trained on as far as the
    sample has room for them; all are scored.
    """
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        chosen = chosen.filter(usable)
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(limit)
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).withColumn(
        "chars", F.length("text").cast("bigint")).filter(F.col("chars") <= SAMPLE_CHARS)
    row = (texts.join(broadcast_if_small(chosen, limit), "doc_id").select("doc_id", "text", "chars", "toxic")
           .dropDuplicates(["doc_id"]).repartition(1).sortWithinPartitions("chars", "doc_id")
           .mapInArrow(_fit_rows, "weights binary, bias double").first())
    if row is None:
        return Model(np.zeros(FEATURES, np.float32), START_BIAS)
    return Model(np.frombuffer(row["weights"], np.float32), row["bias"])


def _scores(found: Sentences, model: Model, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each sentence and probability of each row."""
    z = (np.bincount(found.owner, model.weights[found.features], len(found.rows)) + model.bias
         - _length_odds(found.rows))
    return z, -np.expm1(-np.bincount(found.rows, np.logaddexp(0, z), size))


def _score_rows(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in steps(batch):
            text = part.column("text")
            found = sentences(text)
            z, chances = _scores(found, model, part.num_rows)
            # The worst sentence of each row: the last of them in ascending order.
            order = np.lexsort((-found.starts, z, found.rows))
            last = np.flatnonzero(np.append(np.diff(found.rows[order]) != 0, True)) if len(z) else []
            raw, bounds = text_bytes(text)
            ends = np.append(np.flatnonzero(SENTENCE_ENDS[raw]), len(raw))
            worst, chance = [None] * part.num_rows, [None] * part.num_rows
            for s in order[last]:
                row, start = found.rows[s], found.starts[s]
                end = min(ends[np.searchsorted(ends, start)] + 1, bounds[row + 1])
                worst[row] = raw[start:end].tobytes().decode("utf-8", "replace").strip()
                chance[row] = float(1 / (1 + np.exp(-np.clip(z[s], -30, 30))))
            rest = [part.column(name) for name in part.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(chances), pa.array(worst, pa.string()),
                 pa.array(chance, pa.float64())],
                [*(name for name in part.schema.names if name != "text"),
                 "score", "sentence", "sentence_score"])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, sentence, sentence_score``, one row per row of ``documents``.

    ``score`` is the probability that the whole text is toxic, ``sentence`` the one most
    to blame with its own probability.  A NULL text or one without words scores 0 and
    has no sentence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _score_rows(batches, shared.value),
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
        "score double, sentence string, sentence_score double")


def _keep_rows(batches: Iterator[pa.RecordBatch], model: Model, limit: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        below = [_scores(sentences(part.column("text")), model, part.num_rows)[1] < limit for part in steps(batch)]
        if below:
            yield batch.filter(pa.array(np.concatenate(below)))


def keep_below(documents: DataFrame, model: Model, limit: float) -> DataFrame:
    """The rows of ``documents``, with all their columns, that score below ``limit``.

    NULL and empty texts score 0 and stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.mapInArrow(lambda batches: _keep_rows(batches, shared.value, limit), documents.schema)
