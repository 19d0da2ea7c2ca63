"""Token ids of whole text columns with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlens.llm.words import WHITE, spans, steps, text_bytes

#: How a tokenizer treats the space before a word: some drop white space, byte-level ones
#: keep it.
DROPPED, KEPT = "dropped", "kept"

#: White space beyond ASCII, which belongs to the spaces next to it.
WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Pieces that begin with their only space, and those that have only letters behind it.
SPACED_WORD = r"^ [^\s\x0b\x1c-\x1f" + WIDE_SPACE[1:-1] + "]+$"
SPACED_LETTERS = r"^ \p{L}+$"

#: Signs that no tokenizer joins to a letter before them, so that a word needs to be encoded
#: only once, whichever of them follow it.  Small letters may end with an accent of their own,
#: so capitals count only if they are plain.
SIGNS = ",.;:!?"
SIGNED = r"[A-Z\p{Ll}\p{Lm}\p{Lo}](?P<signs>[,.;:!?]+)$"

#: Pieces that a worker remembers, and those that are encoded as one text.
REMEMBERED = 500_000
JOINED = 1_000


def cut(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of every text between which no tokenizer joins anything, and the row of each.

    A piece is a word with the space before it, or other white space.  Together the pieces
    are the text, so that each different one is encoded once and looked up afterwards.
    """
    raw, bounds = text_bytes(text)
    starts, ends, rows = spans(raw, bounds, WHITE)
    edges = np.zeros(len(raw) + 1, dtype=bool)
    if len(starts):
        # Next to wide white space the end of a stretch is not known, so it isn't cut there.
        wide = pc.match_substring_regex(text, WIDE_SPACE).to_numpy(zero_copy_only=False)[rows]
        first, last = wide & (raw[starts] > 127), wide & (raw[ends - 1] > 127)
        same = rows[1:] == rows[:-1]
        unsure = (last[:-1] | first[1:]) & same
        before = ~np.concatenate((first[:1], np.where(same, unsure, first[1:])))
        after = ~np.concatenate((np.where(same, unsure, last[:-1]), last[-1:]))
        edges[ends[after]] = True
        starts = starts[before & (starts > bounds[rows])]
        edges[starts - 1] = True
        edges[starts[raw[starts - 1] != 32]] = True
    edges[bounds] = True
    at = np.flatnonzero(edges)
    pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(raw))
    return pieces, np.searchsorted(at, bounds)


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids followed by an end id.

    Special tokens are not added, and their names in a text are ordinary text.
    """

    def __init__(self, path: str, spaces: str, end: int):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.end = pa.array([np.uint32(end).tobytes()], pa.large_binary())
        tokens = [self.tokenizer.id_to_token(k) or "" for k in range(self.tokenizer.get_vocab_size())]
        # Byte-level tokens have one character for each byte they stand for.
        self.sizes = np.array([len(x) for x in tokens]) if spaces == KEPT else None
        self.last = np.array([x.endswith("</w>") for x in tokens])
        self.forget()

    def forget(self) -> None:
        """Drop the pieces that are known and their ids."""
        self.pieces, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32)
                for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_joined(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces that begin with their only space.  A tokenizer never joins them, so
        many go in as one text.  The sizes of the tokens tell where each piece ends, or, for
        pieces of letters, the tokens that end a word."""
        raw, bounds = text_bytes(pieces)
        found, stops, before = [], [np.zeros(1, np.int64)], 0
        for low in range(0, len(pieces), JOINED):
            at = bounds[low:low + JOINED + 1]
            ids, = self._encode([raw[at[0]:at[-1]].tobytes().decode()])
            if self.sizes is not None:
                ends = np.searchsorted(np.cumsum(self.sizes[ids]), at[1:] - at[0]) + 1
            else:
                ends = np.flatnonzero(self.last[ids]) + 1
                if len(ends) != len(at) - 1:  # a letter became a letter and a sign, which is a word more
                    each = self._encode(pieces[low:low + JOINED].to_pylist())
                    ids, ends = np.concatenate(each), np.cumsum([len(x) for x in each])
            found.append(ids)
            stops.append(ends + before)
            before += len(ids)
        return _binary(found, np.concatenate(stops))

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Ids of each of different pieces; those that are not known yet are encoded."""
        at = pc.index_in(pieces, value_set=self.pieces)
        missing = np.flatnonzero(at.is_null())
        new = pieces.take(pa.array(missing))
        together = pc.match_substring_regex(new, SPACED_LETTERS if self.sizes is None else SPACED_WORD)
        joined, alone = new.filter(together), new.filter(pc.invert(together))
        places = at.fill_null(0).to_numpy().astype(np.int64)
        together = together.to_numpy(zero_copy_only=False)
        places[np.concatenate((missing[together], missing[~together]))] = len(self.pieces) + np.arange(len(new))
        each = self._encode(alone.to_pylist())
        self.pieces = pa.concat_arrays([self.pieces, joined, alone])
        self.ids = pa.concat_arrays([
            self.ids, self._encode_joined(joined), _binary(each, np.cumsum([0, *map(len, each)]))])
        return self.ids.take(pa.array(places))

    def _encode_different(self, pieces: pa.Array) -> pa.Array:
        """Ids of each of different pieces, where a word and the signs behind it are looked up apart."""
        signed = pc.match_substring_regex(pieces, SIGNED)
        plain, ending = pieces.filter(pc.invert(signed)), pieces.filter(signed)
        parts = pa.concat_arrays([plain, pc.utf8_rtrim(ending, characters=SIGNS),
                                  pc.extract_regex(ending, SIGNED).field("signs")]).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        words, signs = ids[len(plain):len(pieces)], ids[len(pieces):]
        both = pc.binary_join_element_wise(words, signs, pa.scalar(b"", pa.large_binary()))
        places = np.empty(len(pieces), np.int64)
        places[np.argsort(signed.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(pieces))
        return pa.concat_arrays([ids[:len(plain)], both]).take(pa.array(places))

    def encode(self, column: pa.Array) -> list[bytes]:
        """Ids of every text of a large-string column without NULLs, each with its end id."""
        if len(self.pieces) > REMEMBERED:
            self.forget()
        pieces, bounds = cut(column)
        coded = pieces.dictionary_encode()
        # The end id is one more piece behind every text.
        order = np.insert(coded.indices.to_numpy(), bounds[1:], len(coded.dictionary))
        ids = pa.concat_arrays([self._encode_different(coded.dictionary), self.end])
        data, stops = text_bytes(ids.take(pa.array(order)))
        stops = stops[bounds + np.arange(len(bounds))].tolist()
        return [data[low:high].tobytes() for low, high in zip(stops[:-1], stops[1:])]


def _binary(ids: list[np.ndarray], stops: np.ndarray) -> pa.Array:
    """Joined ids as one binary value between each two of the stops."""
    data = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
    return pa.Array.from_buffers(pa.large_binary(), len(stops) - 1, [
        None, pa.py_buffer(4 * stops.astype(np.int64)), pa.py_buffer(data)])


@functools.cache
def encoder(path: str, spaces: str, end: int) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(path, spaces, end)


def encoded(batches: Iterator[pa.RecordBatch], path: str, spaces: str, end: int
            ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches, each with the ids of its column ``text``."""
    one = encoder(path, spaces, end)
    try:
        for batch in batches:
            for part in steps(batch):
                yield part, one.encode(part.column("text"))
    finally:
        one.forget()  # the worker lives on and may need its memory for other steps
