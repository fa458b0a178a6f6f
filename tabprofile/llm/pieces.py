"""Sampled SentencePiece segmentations, reproducible by row key, and lossless decoding.

A text can be cut into vocabulary pieces in many ways.  All ways form a lattice,
in which a segmentation is as likely as the product of its pieces' probabilities.
Forward filtering sums the probability of reaching every position; backward
sampling then draws pieces from the end to the start, each in proportion to the
paths behind it.  Draws depend on the row's key and the place in the text alone,
so a row is cut the same way on every run, however the table is partitioned.

No piece crosses from a word into the space before the next word, so words are
filtered once and sampled wherever they occur, all occurrences at a time.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
# A word is its leading spaces and the text up to the next space or line break.
WORD = re.compile(r" *[^ \n]+| +|\n")
# Least probability of a piece, and that of a character the vocabulary lacks.
LEAST_CHANCE = 1e-6
# Words up to this length are filtered together: the least product over one of them is
# still a normal double.  Longer ones are filtered one by one, with logarithms.
TOGETHER = 48
# Words whose lattices are kept, and characters sampled at a time: both bound memory.
KEPT_WORDS, CHARACTERS = 60_000, 1 << 16
# Factor of the polynomial hash by which pieces are found; any large odd number does.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SLOT_BITS = 20


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with spaces written as spaces; ``byte_ids[b]`` spells byte ``b``."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    spelled: list[bytes]

    @property
    def longest(self) -> int:
        return max(map(len, self.pieces), default=1)


def load_vocabulary(path: str | None = None, sharpness: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model that can fall back to bytes.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder named by the
    environment variable TOKENIZER_DIR.  Unigram scores are log-probabilities.
    Scores of merge-based models are ranks; a piece of rank ``r`` then gets a
    probability in proportion to ``1 / (r + 2.7)``, as word frequencies do.
    ``sharpness`` above 1 prefers likely segmentations, 0 draws evenly.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = range(model.get_piece_size())
    byte_ids = [i for i in size if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError("lossless encoding needs a vocabulary with a piece for every byte")
    plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    ranked = all(s == int(s) for s in scores.values())
    spread = sum(1 / (2.7 - s) for s in scores.values()) if ranked else 1.0
    chance = {i: (1 / (2.7 - s) / spread if ranked else float(np.exp(s))) ** sharpness for i, s in scores.items()}
    pieces = {model.id_to_piece(i).replace(SPACE, " "): (i, max(chance[i], LEAST_CHANCE)) for i in plain}
    if any("\n" in p or " " in p.lstrip(" ") for p in pieces):
        raise ValueError("pieces that continue after a space or line break are not supported")
    spelled = [b""] * len(size)
    for text, (i, _) in pieces.items():
        spelled[i] = text.encode()
    for b, i in enumerate(byte_ids):
        spelled[i] = bytes([b])
    return Vocabulary(pieces, byte_ids, spelled)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Lattices:
    """Filtered lattices of the words met so far.

    Every character of a word is a node, the words' nodes follow each other, and
    a piece of ``n`` characters leads ``n`` nodes back.  Row ``i`` of ``until``
    holds the running total of the chances of pieces of 1, 2, ... characters that
    end at node ``i``, and ``piece`` their ids.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.reach = vocabulary, vocabulary.longest
        known = [(self._hash(_code_points(text)), i, chance) for text, (i, chance) in vocabulary.pieces.items()]
        known.sort()
        self.keys = np.array([k for k, _, _ in known], np.uint64)
        self.ids = np.array([i for _, i, _ in known], np.int32)
        self.chances = np.array([c for _, _, c in known])
        if len(np.unique(self.keys)) < len(self.keys):
            raise ValueError("two pieces have the same hash")
        # Where the keys with the same leading bits begin: most keys are alone there.
        self.slots = np.searchsorted(self.keys, np.arange(1 << SLOT_BITS, dtype=np.uint64) << np.uint64(64 - SLOT_BITS)).astype(np.int32)
        self.crowd = int(np.diff(self.slots, append=len(self.keys)).max())
        self.ends: dict[str, int] = {}
        self.nodes = 0
        self.until = np.empty((0, self.reach), np.float32)
        self.piece = np.empty((0, self.reach), np.int32)
        self.place = np.empty(0, np.int32)

    def forget(self) -> None:
        """Drop the words met last beyond KEPT_WORDS; frequent words are met first and stay."""
        while len(self.ends) > KEPT_WORDS:
            word, end = self.ends.popitem()
            self.nodes = end + 1 - len(word)

    def _ending(self, word: str, end: int, reached: array) -> tuple[list[int], list[float]]:
        """Pieces that end at a place of a long word, shortest first: their lengths, and running totals of their chances."""
        known, sizes, totals, total = self.vocabulary.pieces, [], [], 0.0
        for size in range(1, min(self.reach, end) + 1):
            piece = known.get(word[end - size : end])
            if piece or size == 1:
                total += (piece[1] if piece else LEAST_CHANCE) * math.exp(reached[end - size] - reached[end - 1])
                sizes.append(size)
                totals.append(total)
        return sizes, totals

    def cut_long(self, word: str, state: np.uint64) -> list[int]:
        """Sampled pieces of a word of any length, from its end to its start.

        Only the logarithm of the chance to reach every place is kept.
        """
        reached = array("d", [0.0])
        for end in range(1, len(word) + 1):
            reached.append(reached[-1] + math.log(self._ending(word, end, reached)[1][-1]))
        chances = _chance(state + FACTOR * np.arange(1, len(word) + 1, dtype=np.uint64))
        drawn, end = [], len(word)
        while end:
            sizes, totals = self._ending(word, end, reached)
            size = sizes[min(bisect_right(totals, float(chances[len(drawn)]) * totals[-1]), len(sizes) - 1)]
            piece = self.vocabulary.pieces.get(word[end - size : end])
            drawn.append(piece[0] if piece else -1 - ord(word[end - 1]))
            end -= size
        return drawn

    def _with_room(self, x: np.ndarray, rows: int) -> np.ndarray:
        """``x`` with space for more nodes, which takes no memory before it is written to."""
        larger = np.empty((rows, *x.shape[1:]), x.dtype)
        larger[: self.nodes] = x[: self.nodes]
        return larger

    @staticmethod
    def _hash(points: np.ndarray) -> int:
        total = 0
        for i, c in enumerate(points[::-1].tolist()):
            total += (c + 1) * pow(int(FACTOR), i + 1, 2**64)
        return total % 2**64

    def find(self, words: list[str]) -> np.ndarray:
        """The last node of every word; new words are filtered first."""
        new = [w for w in dict.fromkeys(words) if w not in self.ends]
        if new:
            self._filter(new)
        ends = self.ends
        return np.fromiter((ends[w] for w in words), np.int64, len(words))

    def _filter(self, words: list[str]) -> None:
        lengths = np.array([len(w) for w in words], np.int64)
        points = _code_points("".join(words))
        n, last = len(points), np.cumsum(lengths)
        place = np.arange(n) - np.repeat(last - lengths, lengths)

        chance, piece = np.zeros((n, self.reach)), np.zeros((n, self.reach), np.int32)
        chance[:, 0], piece[:, 0] = LEAST_CHANCE, -1 - points.astype(np.int32)
        hashed, power = np.zeros(n, np.uint64), np.uint64(1)
        inside = np.arange(n)
        for size in range(self.reach):
            inside = inside[place[inside] >= size]
            if not len(inside):
                break
            power = np.multiply(power, FACTOR, dtype=np.uint64)
            hashed[inside] += (points[inside - size].astype(np.uint64) + np.uint64(1)) * power
            wanted, last_key = hashed[inside], len(self.keys) - 1
            slot = self.slots[wanted >> np.uint64(64 - SLOT_BITS)]
            for step in range(self.crowd):
                at = np.minimum(slot + step, last_key)
                known = self.keys[at] == wanted
                rows, at = inside[known], at[known]
                chance[rows, size], piece[rows, size] = self.chances[at], self.ids[at]

        # Forward filtering, all words at a time: first characters, second characters, ...
        order = np.argsort(place, kind="stable")
        steps = np.searchsorted(place[order], np.arange(place.max() + 2))
        paths, forward = chance[order], np.zeros(n)
        back = np.arange(1, self.reach + 1)
        for step, (low, high) in enumerate(zip(steps, steps[1:])):
            here, reached = order[low:high], min(step + 1, self.reach)
            own = paths[low:high]
            inner = min(step, self.reach)  # longer pieces begin the word, where the chance is 1
            if inner:
                own[:, :inner] *= forward[here[:, None] - back[:inner]]
            np.cumsum(own[:, :reached], axis=1, out=own[:, :reached])
            forward[here] = own[:, reached - 1]
            own /= own[:, reached - 1, None].copy()
            own[:, reached:] = 1.0
        share = np.empty((n, self.reach), np.float32)
        share[order] = paths
        share[share >= 1] = np.inf

        if self.nodes + n > len(self.until):
            for name in ("until", "piece", "place"):
                setattr(self, name, self._with_room(getattr(self, name), 2 * (self.nodes + n)))
        own = slice(self.nodes, self.nodes + n)
        self.until[own], self.piece[own], self.place[own] = share, piece, place
        self.ends.update(zip(words, (self.nodes + last - 1).tolist()))
        self.nodes += n


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _chance(state: np.ndarray) -> np.ndarray:
    """A number in [0, 1) for every state."""
    return (_mixed(state) >> np.uint64(40)).astype(np.float32) / np.float32(2**24)


def sample(lattices: Lattices, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts end to end, and the offsets where each text's pieces begin."""
    found = [WORD.findall(" " + t) if t else [] for t in texts]
    counts = np.array([len(w) for w in found], np.int64)
    every = [w for ws in found for w in ws]
    long = [i for i, w in enumerate(every) if len(w) > TOGETHER]
    at = np.delete(np.arange(len(every)), long)
    node = lattices.find([w for w in every if len(w) <= TOGETHER])
    begins = np.cumsum(counts) - counts
    place = np.arange(len(every)) - np.repeat(begins, counts)
    state = _mixed(np.repeat(seeds.astype(np.int64).view(np.uint64), counts) ^ _mixed(place.astype(np.uint64)))
    cut = [np.array(lattices.cut_long(every[i], state[i]), np.int64) for i in long]
    state, drawn = state[at], []
    while len(at):
        state = state + FACTOR
        size = (_chance(state)[:, None] >= lattices.until[node]).sum(1)
        drawn.append((at, lattices.piece[node, size]))
        on = size < lattices.place[node]
        at, node, state = at[on], node[on] - size[on] - 1, state[on]

    taken = np.zeros(int(counts.sum()), np.int64)
    for words, _ in drawn:
        taken[words] += 1
    taken[long] = [len(pieces) for pieces in cut]
    ends = np.cumsum(taken)
    out = np.empty(int(taken.sum()), np.int64)
    for step, (words, chosen) in enumerate(drawn):
        out[ends[words] - 1 - step] = chosen
    for i, pieces in zip(long, cut):
        out[ends[i] - len(pieces) : ends[i]] = pieces[::-1]
    offsets = np.concatenate([[0], ends])[np.concatenate([begins, [len(taken)]])]
    return _spelled_out(lattices.vocabulary, out, offsets)


def _spelled_out(vocabulary: Vocabulary, pieces: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that the vocabulary lacks by the pieces of their bytes."""
    odd = np.flatnonzero(pieces < 0)
    if not len(odd):
        return pieces, offsets
    kinds, which = np.unique(pieces[odd], return_inverse=True)
    spelled = [[vocabulary.byte_ids[b] for b in chr(-1 - k).encode("utf-8", "surrogatepass")] for k in kinds]
    size = np.ones(len(pieces), np.int64)
    size[odd] = np.array([len(s) for s in spelled])[which]
    begins = np.concatenate([[0], np.cumsum(size)])
    out = np.repeat(pieces, size)
    for i in range(4):
        long = size[odd] > i
        table = np.array([s[i] if len(s) > i else 0 for s in spelled])
        out[begins[odd[long]] + i] = table[which[long]]
    return out, begins[offsets]


def encode(text: Column, key: Column, vocabulary: Vocabulary) -> Column:
    """Sampled piece ids of whole texts: null for null, empty for empty texts.

    Rows with equal text and key get equal pieces; a null key is a key like any other.
    """

    @F.arrow_udf("array<int>")
    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lattices = Lattices(vocabulary)
        for texts, seeds in batches:
            seeds, ids, lengths = seeds.to_numpy(zero_copy_only=False), [], []
            low, size, part = 0, 0, []
            for i, text in enumerate(texts, 1):
                part.append(text.as_py() or "")
                size += len(part[-1])
                if size >= CHARACTERS or i == len(texts):
                    pieces, offsets = sample(lattices, part, seeds[low:i])
                    ids.append(pieces.astype(np.int32))
                    lengths.append(np.diff(offsets))
                    low, size, part = i, 0, []
                    lattices.forget()
            if not ids:
                yield pa.array([], pa.list_(pa.int32()))
                continue
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
            missing = np.asarray(texts.is_null())
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)), mask=pa.array(missing) if missing.any() else None)

    return apply(text, F.xxhash64(key))


def decode(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The text that the piece ids spell; the exact inverse of :func:`encode`."""

    spelled = vocabulary.spelled  # all that tasks need of the vocabulary

    @F.arrow_udf("string")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, valid = batch.values.to_numpy(zero_copy_only=False), np.asarray(batch.is_valid())
            edges = batch.offsets.to_numpy()
            yield pa.array(
                [
                    b"".join([spelled[i] for i in ids[low:high].tolist()])[1:].decode("utf-8", "replace") if ok else None
                    for low, high, ok in zip(edges, edges[1:], valid)
                ],
                pa.string(),
            )

    return apply(pieces)
