"""Language-model scores by deleted interpolation.

The probability of a word after its predecessor mixes three maximum-likelihood
estimates, of the word pair, of the word alone and of any word at all.  The weights
depend on how frequent the predecessor is, and are learned by expectation-maximisation
on held-out counts: each training token is held out in turn, so its own occurrence does
not count for its estimates (the "deleted" of the name).

Every word and every word pair has a count of its own, however rare.  No task holds all
of them:

* Texts are cut into steps of a few megabytes.  A step knows its different words and
  pairs, and asks for the counts of each once, however often it occurs.
* The questions are dealt by key to buckets, which add up what all steps hold of a key
  and answer every step.  A very frequent word costs a bucket one entry for each step.
* Texts and answers of a step come together again, and its tokens are scored there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import parts_for, stored
from feedlens.llm.words import hash_words, mix, steps

#: Tokens whose keys make up a bucket, and bytes of text in one step.
BUCKET_TOKENS = 2_000_000
STEP = 8 << 20
#: Held-out estimates are gathered by their logarithm to base 2 in steps of an eighth.
FINE = 8
ROUNDS = 60

#: The token behind every text, which is also the context of its first word.
END = np.uint64(0x9E3779B97F4A7C15)


class Totals(NamedTuple):
    """Training tokens, and how many different ones there are."""

    tokens: int
    distinct: int


def _pack(values: np.ndarray) -> bytes:
    """Compress integers.  Their first bytes come first, then all second ones and so on, as
    the upper bytes are mostly 0."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = pa.Codec("zstd").decompress(packed[8:], size * width, asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, size).T).view(kind).reshape(size)


def _pack_keys(keys: np.ndarray) -> bytes:
    """Compress ascending keys by their distances."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


class Step(NamedTuple):
    """The texts of a step: ids, tokens and training flag of each, the different words in
    ascending order, and the place of every token among them."""

    ids: np.ndarray
    sizes: np.ndarray
    trains: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Key, context and word of each different pair, ordered by key, and the pair of
        every token.  The token before a text is the end of another one."""
        both = np.roll(self.tokens, 1).astype(np.int64) * len(self.words) + self.tokens
        different, pair = np.unique(both, return_inverse=True)
        context, word = np.divmod(different, len(self.words))
        keys = mix(self.words[context] * END + self.words[word])
        order = np.argsort(keys)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return keys[order], context[order], word[order], place[pair]


_STEP = ("step bigint, n_tokens bigint, n_training bigint, ids binary, sizes binary, trains binary, words binary, "
         "tokens binary")


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each step."""
    for batch in batches:
        for part in steps(batch, size=STEP):
            found = hash_words(part.column("text"))
            sizes = np.bincount(found.rows, minlength=found.n_rows) + 1
            hashes = np.full(int(sizes.sum()), END)
            inside = np.ones(len(hashes), dtype=bool)
            inside[np.cumsum(sizes) - 1] = False
            hashes[inside] = found.hashes
            words, tokens = np.unique(hashes, return_inverse=True)
            ids = part.column("doc_id").to_numpy()
            trains = part.column("training").to_numpy(zero_copy_only=False).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({
                "step": [int(np.bitwise_xor.reduce(mix(ids.view(np.uint64))).view(np.int64))],
                "n_tokens": [len(tokens)], "n_training": [int(sizes[trains > 0].sum())],
                "ids": [_pack(ids)], "sizes": [_pack(sizes)], "trains": [_pack(trains)],
                "words": [_pack_keys(words)], "tokens": [_pack(tokens.astype(np.uint32))]})


def _load(row: dict[str, bytes]) -> Step:
    return Step(_unpack(row["ids"], np.int64), _unpack(row["sizes"], np.int64), _unpack(row["trains"], np.uint8),
                _unpack_keys(row["words"]), _unpack(row["tokens"], np.uint32))


_QUESTION = "bucket int, step bigint, words binary, n_words binary, pairs binary, n_pairs binary"


def _questions(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Words and pairs of every step, with their training tokens in it, cut by bucket."""
    edges = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)
    for batch in batches:
        for k in range(batch.num_rows):
            row, = batch.slice(k, 1).to_pylist()
            step = _load(row)
            keys, _, _, pair = step.pairs()
            trains = np.repeat(step.trains, step.sizes)
            parts = []
            for names, place in ((step.words, step.tokens), (keys, pair)):
                counts = np.bincount(place, trains, len(names)).astype(np.uint32)
                at = [0, *np.searchsorted(names, edges), len(names)]
                parts.append([(names[low:high], counts[low:high]) for low, high in zip(at[:-1], at[1:])])
            full = [n for n in range(buckets) if len(parts[0][n][0]) or len(parts[1][n][0])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([row["step"]] * len(full), pa.int64())]
                + [pa.array([pack(part[n][which]) for n in full], pa.binary())
                   for part in parts for which, pack in enumerate((_pack_keys, _pack))],
                ["bucket", "step", "words", "n_words", "pairs", "n_pairs"])


def _add_up(keys: pd.Series, counts: pd.Series) -> tuple[list[bytes], int]:
    """Count of each key over all steps, packed by step, and how many keys occur in training."""
    keys = [_unpack_keys(x) for x in keys]
    different, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, np.concatenate([_unpack(x, np.uint32) for x in counts]), len(different))
    ends = np.cumsum([len(x) for x in keys])
    answers = np.split(total.astype(np.int64)[place], ends[:-1])
    return [_pack(x) for x in answers], int((total > 0).sum())


def _answers(frame: pd.DataFrame) -> pd.DataFrame:
    words, distinct = _add_up(frame["words"], frame["n_words"])
    pairs, _ = _add_up(frame["pairs"], frame["n_pairs"])
    # The number of different words travels on one of the rows.
    return pd.DataFrame({"step": frame["step"], "bucket": frame["bucket"], "of_words": words, "of_pairs": pairs,
                         "distinct": [distinct] + [0] * (len(frame) - 1)})


class Counted(NamedTuple):
    """A step with the training counts of its words, and for each different pair those of its
    context, its word and itself; ``pair`` is the pair of every token."""

    step: Step
    words: np.ndarray
    context: np.ndarray
    word: np.ndarray
    both: np.ndarray
    pair: np.ndarray


def _with_counts(frame: pd.DataFrame) -> Counted:
    """Put the texts of a step and the answers of all buckets together."""
    asked = frame["tokens"].notna()
    step = _load(frame[asked].iloc[0])
    answers = frame[~asked].sort_values("bucket")
    words, both = (np.concatenate([_unpack(x, np.int64) for x in answers[name]]) for name in ("of_words", "of_pairs"))
    _, context, word, pair = step.pairs()
    return Counted(step, words, words[context], words[word], both, pair)


def _level(context: np.ndarray) -> np.ndarray:
    """Frequency bucket of contexts: the logarithm of their tokens to base 2."""
    return np.log2(np.maximum(context, 1)).astype(np.int64)


def _held_out(frame: pd.DataFrame, totals: Totals) -> pd.DataFrame:
    """Held-out estimates of the training tokens of a step, gathered by frequency bucket and
    logarithm.

    Each token is scored with its own occurrence taken out; -1 stands for an estimate of 0.
    """
    step, _, context, word, both, pair = _with_counts(frame)
    n = np.bincount(pair, np.repeat(step.trains, step.sizes), len(both)).astype(np.int64)
    some = n > 0
    context, word, both = context[some], word[some], both[some]

    def scaled(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(part > 0, np.rint(-np.log2(part / whole) * FINE), -1).astype(np.int64)

    found = pd.DataFrame({"level": _level(context), "pair": scaled(both - 1, context - 1),
                          "word": scaled(word - 1, totals.tokens - 1), "n": n[some]})
    return found.groupby(["level", "pair", "word"], as_index=False)["n"].sum()


def learn_weights(counted: DataFrame, totals: Totals) -> np.ndarray:
    """Mixture weights by expectation-maximisation: a row for each frequency bucket of
    the context, for the pair, the word and any word."""
    gathered = counted.groupBy("step").applyInPandas(
        lambda frame: _held_out(frame, totals), "level bigint, pair bigint, word bigint, n bigint"
    ).groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    weights = np.full((64, 3), 1 / 3)
    weights[0] = 0, 1 / 2, 1 / 2  # nothing is known of what follows a word seen once at most
    any_word = 1 / (totals.distinct + 1)
    for level, part in gathered.groupby("level"):
        estimates = np.stack([np.where(part[x] >= 0, 2.0 ** (-part[x] / FINE), 0) for x in ("pair", "word")]
                             + [np.full(len(part), any_word)], 1)
        n = part["n"].to_numpy(float)
        for _ in range(ROUNDS):
            share = estimates * weights[level]
            share /= share.sum(1, keepdims=True)
            weights[level] = (share * n[:, None]).sum(0) / n.sum()
    # A word never seen keeps a probability above 0.
    return np.maximum(weights, 1e-9) / np.maximum(weights, 1e-9).sum(1, keepdims=True)


def _score_step(frame: pd.DataFrame, totals: Totals, weights: np.ndarray) -> pd.DataFrame:
    step, words, context, word, both, pair = _with_counts(frame)
    mixed = weights[_level(context)]
    p = (mixed[:, 0] * both / np.maximum(context, 1) + mixed[:, 1] * word / max(totals.tokens, 1)
         + mixed[:, 2] / (totals.distinct + 1))
    base = np.log10((words + 1) / (totals.tokens + totals.distinct + 1))
    rows = np.repeat(np.arange(len(step.ids)), step.sizes)
    return pd.DataFrame({
        "doc_id": step.ids, "n_tokens": step.sizes,
        "n_known": np.bincount(rows, (words > 0)[step.tokens]).astype(np.int64),
        "base_score": np.bincount(rows, base[step.tokens]), "score": np.bincount(rows, np.log10(p)[pair])})


def score(documents: DataFrame, training: Column) -> DataFrame:
    """Score every text with a model of those for which ``training``, a condition on
    ``doc_id``, holds.

    One row per document: ``doc_id, trained_on, n_tokens, n_known, train_tokens,
    base_score, score``.  Scores are logarithms to base 10; ``base_score`` comes from
    word counts alone with one added to each.  A NULL or empty text is its end token.
    Rows with a NULL ``doc_id`` are left out; of repeated ids one row counts.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).filter(
        "doc_id IS NOT NULL")
    if texts.groupBy("doc_id").count().filter("count > 1").limit(1).count():
        texts = stored(texts.groupBy("doc_id").agg(F.min("text").alias("text")), "single-texts")
    read = stored(texts.withColumn("training", training).mapInArrow(_read_texts, _STEP), "text-steps")
    size, tokens = read.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("n_tokens", "n_training"))).first()
    buckets = parts_for(size, BUCKET_TOKENS, spark)
    answers = stored(read.mapInArrow(lambda batches: _questions(batches, buckets), _QUESTION).groupBy(
        "bucket").applyInPandas(_answers, "step bigint, bucket int, of_words binary, of_pairs binary, distinct bigint"),
        "token-counts")
    totals = Totals(tokens, answers.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0])
    counted = read.drop("n_tokens", "n_training").unionByName(answers.drop("distinct"), allowMissingColumns=True)
    weights = learn_weights(counted, totals)
    return counted.groupBy("step").applyInPandas(
        lambda frame: _score_step(frame, totals, weights),
        "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double").select(
        "doc_id", training.alias("trained_on"), "n_tokens", "n_known",
        F.lit(totals.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
