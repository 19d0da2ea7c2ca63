"""Languages of texts that may mix several.

Every word gets a score for each language: the log-probability of its byte n-grams in
labelled texts of that language.  The script of its letters narrows the candidates to the
languages written in it.  The Viterbi algorithm then labels the words of a text so that the
scores are highest after a penalty for each change of language, which gives spans instead of
single odd words.  The language with the most letters names the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import mix, steps

#: Texts of each language that a model learns from, about; all, where there are fewer.
SAMPLE = 4_000
#: Sizes in bytes of the n-grams, and the number of their hash buckets.
GRAMS, BUCKETS = (2, 3, 4, 5), 1 << 16
#: What a change of language costs, as a log-probability.
SWITCH = 12.0
#: First code point of each script or group of scripts with letters of their own.
SCRIPTS = {
    "Latin": 0x41, "Greek": 0x370, "Cyrillic": 0x400, "Armenian": 0x530, "Hebrew": 0x590, "Arabic": 0x600,
    "Devanagari": 0x900, "other Indic": 0x980, "Thai": 0xE00, "Lao and Tibetan": 0xE80, "Burmese": 0x1000,
    "Georgian": 0x10A0, "Hangul letters": 0x1100, "African and American": 0x1200, "Khmer": 0x1780,
    "Latin additions": 0x1E00, "Greek additions": 0x1F00, "symbols": 0x2000, "Kana": 0x3040, "Han": 0x3100,
    "Hangul": 0xAC00, "other": 0xD7B0}
_FIRST = np.array(list(SCRIPTS.values()))
_SAME = {"Latin additions": "Latin", "Greek additions": "Greek"}
_SCRIPT = np.array([list(SCRIPTS).index(_SAME.get(name, name)) for name in SCRIPTS])
#: Share of a language's letters from which on a script counts as its own.
SCRIPT_SHARE = 0.01


class Words(NamedTuple):
    """Words of a column: number of each different word and row of every one in order; of
    the different words, the letters and their count."""

    ids: np.ndarray
    rows: np.ndarray
    letters: pa.Array
    sizes: np.ndarray


def words_of(text: pa.Array) -> Words:
    """Split a column at white space; only the letters of a word count, in lower case."""
    split = pc.ascii_split_whitespace(text)
    coded = split.flatten().dictionary_encode()
    letters = pc.utf8_lower(pc.replace_substring_regex(coded.dictionary, r"[^\pL\pM]+", ""))
    return Words(coded.indices.to_numpy(), pc.list_parent_indices(split).to_numpy(), letters,
                 pc.utf8_length(letters).to_numpy())


def grams(letters: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and word of all n-grams, those at the ends of a word marked by a space."""
    raw = np.frombuffer(b" " + " ".join(letters.to_pylist()).encode() + b" ", np.uint8)
    spaces = np.concatenate(([0], np.cumsum(raw == 32)))
    buckets, words, value = [], [], raw.astype(np.uint64)
    for n in range(2, GRAMS[-1] + 1):
        value = value[:-1] * np.uint64(256) + raw[n - 1:]
        if n in GRAMS:
            starts = np.arange(len(value))
            inside = spaces[starts + n - 1] == spaces[starts + 1]
            some = starts[inside & ~((raw[starts] == 32) & (raw[starts + 1] == 32))]
            buckets.append((mix(value[some] + np.uint64(n << 56)) % np.uint64(BUCKETS)).astype(np.int64))
            words.append(spaces[some + 1] - 1)
    return np.concatenate(buckets), np.concatenate(words)


def scripts(letters: pa.Array) -> np.ndarray:
    """Script of the first letter of every word; of an empty one, any."""
    first = pc.utf8_slice_codeunits(letters, 0, 1).to_pylist()
    return _SCRIPT[np.maximum(0, np.searchsorted(_FIRST, [ord(x or "a") for x in first], side="right") - 1)]


class Model(NamedTuple):
    """Languages, log-probability of every n-gram bucket in each, and their scripts."""

    languages: list[str]
    chances: np.ndarray
    written: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-gram buckets of each language, and behind them the letters of each script."""
    for batch in batches:
        for part in steps(batch):
            words = words_of(part.column("text"))
            languages = part.column("lang").dictionary_encode()
            bucket, word = grams(words.letters)
            script = scripts(words.letters)
            for k, language in enumerate(languages.dictionary.to_pylist()):
                own = languages.indices.to_numpy()[words.rows] == k
                often = np.bincount(words.ids[own], minlength=len(words.letters))
                seen = np.concatenate((np.bincount(bucket, often[word], BUCKETS),
                                       np.bincount(script, often * words.sizes, len(SCRIPTS)))).astype(np.int64)
                some = np.flatnonzero(seen)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(some), pa.string()),
                                                  "bucket": pa.array(some, pa.int64()), "n": pa.array(seen[some])})


def train(documents: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> Model:
    """Learn from the columns ``text`` and ``lang`` of the ``usable`` rows.

    About ``sample`` texts of each language count, chosen by a hash of the text, and all of a
    rarer one.  Rows without text or label teach nothing.  What the driver gets has one number
    for each bucket and language.
    """
    labelled = documents.filter((F.lit(True) if usable is None else usable)
                                & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    per_language = {row.lang: row.n for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not per_language:
        return Model([], np.zeros((0, BUCKETS)), np.zeros((0, len(SCRIPTS)), bool))
    every = F.create_map(*[F.lit(x) for language, n in per_language.items() for x in (language, -(-n // sample))])
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), every[F.col("lang")]) == 0)
    counted = chosen.mapInArrow(_count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow()
    languages = sorted(per_language)
    table = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    row = np.searchsorted(languages, counted["lang"].to_pylist()) if len(counted) else []
    table[row, counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    seen, letters = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    chances = np.log(seen / seen.sum(axis=1, keepdims=True)) / len(GRAMS)
    return Model(languages, chances.astype(np.float32), letters > SCRIPT_SHARE * letters.sum(axis=1, keepdims=True))


def word_scores(words: Words, model: Model) -> np.ndarray:
    """Score of every different word in each language; 0 in all if it has no letters."""
    bucket, word = grams(words.letters)
    scores = np.stack([np.bincount(word, row[bucket], len(words.letters)) for row in model.chances], axis=1)
    written = model.written[:, scripts(words.letters)].T
    written |= ~written.any(axis=1, keepdims=True)  # a script that no language has rules none out
    scores[~written] -= 2 * SWITCH
    scores[words.sizes == 0] = 0
    return scores


def label(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Best language of every word; the words of text ``k`` begin at ``bounds[k]``."""
    texts, sizes = len(bounds) - 1, np.diff(bounds)
    row = np.repeat(np.arange(texts), sizes)
    total = np.stack([np.bincount(row, x, texts) for x in scores.T], axis=1)
    main = total.argmax(axis=1)
    labels = main[row]
    if not len(scores) or scores.shape[1] < 2:
        return labels
    # Where no stretch of words gains as much in other languages as a change costs, the best
    # single language is the best path.  Gains start anew with every text.
    every = np.arange(len(row))
    other = scores.copy()
    other[every, labels] = -np.inf
    gain = other.max(axis=1) - scores[every, labels]
    sums = np.cumsum(gain)
    sums -= row * (np.ptp(sums) + np.abs(gain).max() + 1)
    most = sums - np.minimum.accumulate(sums - gain)
    mixed = np.unique(row[most > SWITCH])
    mixed = mixed[np.argsort(-sizes[mixed], kind="stable")]
    if not len(mixed):
        return labels
    came = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1])
    start, size = bounds[mixed], sizes[mixed]
    best = scores[start].copy()
    live = len(mixed)
    for t in range(1, int(size[0])):
        live = int(np.searchsorted(-size, -t, side="left"))
        now = best[:live]
        top = now.argmax(axis=1)
        changed = now.max(axis=1)[:, None] - SWITCH
        came[start[:live] + t] = np.where(changed > now, top[:, None], own)
        best[:live] = np.maximum(now, changed) + scores[start[:live] + t]
    at = best.argmax(axis=1)
    for t in range(int(size[0]) - 1, -1, -1):
        live = int(np.searchsorted(-size, -t, side="left"))
        place = start[:live] + t
        labels[place] = at[:live]
        at[:live] = came[place, at[:live]]
    return labels


_SPANS = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _identify(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, "und"], object)
    for batch in batches:
        for part in steps(batch):
            n, kinds = part.num_rows, len(model.languages)
            words = words_of(part.column("text"))
            if kinds:
                letters = words.sizes[words.ids]
                scores = word_scores(words, model)[words.ids]
                bounds = np.searchsorted(words.rows, np.arange(n + 1))
                labels = label(scores, bounds)
                amounts = np.bincount(words.rows * kinds + labels, letters, n * kinds).reshape(n, kinds)
                known = amounts.sum(axis=1) > 0
                main = amounts.argmax(axis=1)
                # How likely its own spans are in this language rather than in any other.
                own = labels == main[words.rows]
                chance = np.stack([np.bincount(words.rows[own], x[own], n) for x in scores.T], axis=1)
                chance = 1 / np.exp(np.minimum(chance - chance[np.arange(n), main][:, None], 50)).sum(axis=1)
                score = np.where(known, chance * amounts.max(axis=1) / np.maximum(1, amounts.sum(axis=1)), 0.0)
                spans: list[list] = [[] for _ in range(n)]
                cuts = np.flatnonzero((np.diff(words.rows, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
                for low, high in zip(cuts.tolist(), [*cuts[1:].tolist(), len(labels)]):
                    row = int(words.rows[low])
                    if known[row]:
                        spans[row].append((names[labels[low]], low - int(bounds[row]), high - int(bounds[row])))
                found = names[np.where(known, main, kinds)]
            else:
                found, score, spans = ["und"] * n, np.zeros(n), [[]] * n
            yield pa.RecordBatch.from_pydict(
                {"doc_id": part.column("doc_id"), "lang_pred": pa.array(found, pa.string()),
                 "score": pa.array(score, pa.float64()), "spans": pa.array(spans, _SPANS)})


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """Language of every text: ``doc_id, lang_pred, score, spans``, a row for each row.

    ``score`` is the share of the letters in that language times the chance that these parts
    are in no other.  ``spans`` lists ``lang`` with the first word and the one behind the last,
    words counted from 0 between ASCII white space.  Texts that are NULL or have no letter
    get ``und``, score 0 and no spans, and so do all if the model learned no language.  Of
    equally likely languages the first in alphabetical order counts.
    """
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _identify(batches, model),
        "doc_id bigint, lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>")
