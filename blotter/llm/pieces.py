"""Sampled subword encoding over a piece lattice, and lossless decoding.

All ways to spell a text with a vocabulary's pieces form a lattice. Filtering
forward sums the weight of every way to reach a position; sampling backward
then draws one way, each with its exact probability. The draws are hashes of the
row's key and the position in the text, so an encoding is the same in every
run, however rows are dealt over tasks.

Where no piece of the vocabulary holds a space behind another character, the
lattice falls apart before every run of spaces. Distinct words, each with the
spaces before it, are then filtered once per slice of texts, and all words of a
slice are sampled together. Words may have any length: a text without spaces is
one word, and so is any text if pieces reach across words. Long ones are cut
between characters that no piece holds side by side, which changes no lattice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Characters from which a word is looked through for places that no piece spans.
LONG_WORD = 64
#: Characters worked on at once.
SLICE = 1_000_000
_FACTOR, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_FILTER_BITS = 20


class Vocabulary:
    """Pieces, their log weights and the ids of single bytes.

    Ids below ``size`` are those of the model. A model without byte pieces
    gets the ids ``size`` to ``size + 255`` for them. Merge ranks, as in a
    BPE model, become weights by Zipf's law; log probabilities stay.
    """

    def __init__(self, pieces: list[str], scores: list[float], bytes_at: dict[int, int], temperature: float):
        self.size = len(pieces)
        self.bytes_at = np.array([bytes_at.get(b, self.size + b) for b in range(256)], np.int32)
        spelled = set(bytes_at.values())
        usable = [(p.replace(SPACE, " "), i) for i, p in enumerate(pieces) if p and scores[i] > -1e8 and i not in spelled]
        #: Whether a piece reaches from one word into the next.
        self.joins_words = any(re.search("[^ ] ", text) for text, _ in usable)
        self.texts = [b""] * (self.size + 256)
        for text, i in usable:
            self.texts[i] = text.encode()
        for b, i in enumerate(self.bytes_at):
            self.texts[i] = bytes([b])
        weights = np.array([scores[i] for _, i in usable])
        if (weights == np.round(weights)).all():
            weights = -np.log(2 - weights)
        codes = [_codes(text) for text, _ in usable]
        #: All two characters that stand side by side in a piece.
        self.neighbours = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(_neighbours, codes)]))
        prefixes = [_hashes(c) for c in codes]
        hashes = np.array([x[-1] for x in prefixes], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array([i for _, i in usable], np.int32)[order]
        self.weights = (weights * temperature)[order]
        self.longest = max(map(len, codes), default=1)
        #: 1 where a piece begins so, 2 where one is so; other texts share a slot at times.
        self.filter = np.zeros(1 << _FILTER_BITS, np.uint8)
        self.filter[_slot(np.concatenate(prefixes))] = 1
        self.filter[_slot(self.hashes)] |= 2
        #: Where in ``hashes`` a slot's last piece stands; pieces that share a slot are searched for.
        self.place = np.zeros(1 << _FILTER_BITS, np.int32)
        self.place[_slot(self.hashes)] = np.arange(len(self.hashes))


    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` of the model's pieces, and whether there is such a piece."""
        place = self.place[_slot(hashes)]
        other = np.flatnonzero(self.hashes[place] != hashes)
        place[other] = np.minimum(np.searchsorted(self.hashes, hashes[other]), len(self.hashes) - 1)
        return place, self.hashes[place] == hashes


def read_vocabulary(model_file: str, temperature: float = 0.5) -> Vocabulary:
    """The vocabulary of a SentencePiece model; lower temperatures sample more freely."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
    return Vocabulary(
        [model.id_to_piece(i) if plain[i] else "" for i in ids], [model.get_score(i) for i in ids],
        {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}, temperature,
    )


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _neighbours(codes: np.ndarray) -> np.ndarray:
    """Every two characters that follow one another, as one number."""
    return codes[:-1] << np.uint64(32) | codes[1:]


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of all beginnings of a piece."""
    values = [np.zeros(1, np.uint64)]
    for c in codes:
        values.append(values[-1] * _FACTOR + c + np.uint64(1))
    return np.concatenate(values[1:])


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _SPREAD) >> np.uint64(64 - _FILTER_BITS)


def _spread(x: np.ndarray) -> np.ndarray:
    """Mixes all bits of 64-bit values."""
    for _ in range(2):
        x = x * _SPREAD
        x = x ^ (x >> np.uint64(32))
    return x * _SPREAD


class _Lattice:
    """Lattices of distinct words, filtered forward.

    Words stand sorted by length, the longest first, and characters are
    numbered column by column: character k of word r is ``column[k] + r``.
    Edges are grouped by the character they end at; ``first[p]`` to
    ``first[p + 1]`` are those of character p, ``upto`` is the probability of
    the edges up to each.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-self.sizes, kind="stable")
        self.rank = np.empty(len(words), np.int64)
        self.rank[order] = np.arange(len(words))
        longest = int(self.sizes.max())
        tall = np.searchsorted(-self.sizes[order], -np.arange(longest + 1), "left")  # words longer than k
        self.column = np.concatenate([[0], np.cumsum(tall[:-1] if longest else tall)])
        offset = np.arange(self.sizes.sum()) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        codes = np.empty(len(offset), np.uint64)
        codes[self.column[offset] + np.repeat(self.rank, self.sizes)] = _codes("".join(words))

        n = np.diff(self.column)
        begin = np.repeat(np.arange(longest), n)
        row = np.arange(len(codes)) - self.column[begin]
        value = np.zeros(len(codes), np.uint64)
        known = np.zeros(len(codes), bool)
        found = []
        for length in range(1, vocabulary.longest + 1):
            end = begin + length - 1
            inside = end < longest
            inside[inside] = row[inside] < n[end[inside]]
            begin, row, value, end = begin[inside], row[inside], value[inside], end[inside]
            last = self.column[end] + row
            value = value * _FACTOR + codes[last] + np.uint64(1)
            kind = vocabulary.filter[_slot(value)]
            whole = np.flatnonzero(kind & 2)
            place, hit = vocabulary.find(value[whole])
            at, place = last[whole[hit]], place[hit]
            known[at] |= length == 1
            found.append((at, np.full(len(at), length, np.int16), vocabulary.ids[place], vocabulary.weights[place]))
            more = kind > 0
            begin, row, value = begin[more], row[more], value[more]
            if not len(begin):
                break
        other = np.flatnonzero(~known)  # spelled in bytes
        found.append((other, np.ones(len(other), np.int16), np.full(len(other), -1, np.int32), np.full(len(other), vocabulary.weights.min(initial=0) - 1)))
        end, self.length, self.piece, weight = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(end, kind="stable")
        self.length, self.piece = self.length[order], self.piece[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(end, minlength=len(codes)))])
        self.upto = self._filter_forward(weight[order])

    def _filter_forward(self, weight: np.ndarray) -> np.ndarray:
        total = np.zeros(self.column[-1])  # log weight of all ways up to each character
        upto = np.empty(len(weight))
        for k, (a, b) in enumerate(zip(self.column[:-1], self.column[1:])):
            edges = slice(self.first[a], self.first[b])
            cuts, n = self.first[a:b] - self.first[a], np.diff(self.first[a : b + 1])
            way, before = weight[edges], k - self.length[edges].astype(np.int64)
            if k:
                row = np.repeat(np.arange(b - a), n)
                way = way + np.where(before >= 0, total[self.column[np.maximum(before, 0)] + row], 0.0)
            most = np.maximum.reduceat(way, cuts)
            share = np.exp(way - np.repeat(most, n))
            mass = np.add.reduceat(share, cuts)
            total[a:b] = most + np.log(mass)
            running = np.cumsum(share / np.repeat(mass, n))
            running -= np.repeat(np.arange(b - a), n)  # each character's shares add up to one
            running[cuts + n - 1] = 2.0  # the last edge takes what rounding leaves
            upto[edges] = running
        return upto


def _words(text: str, vocabulary: Vocabulary) -> list[str]:
    """The text cut where no piece reaches across: before runs of spaces, and inside long words."""
    if vocabulary.joins_words:
        words = [text] * bool(text)
    elif "\0" in text or "  " in text:
        words = re.findall(" *[^ ]+| +", text)
    else:
        words = text.replace(" ", "\0 ").split("\0")
        words = words if words[0] else words[1:]
    if len(text) <= LONG_WORD or max(map(len, words)) <= LONG_WORD:
        return words
    parts = []
    for word in words:
        cuts = [0, len(word)]
        if len(word) > LONG_WORD:
            cuts[1:1] = (1 + np.flatnonzero(~np.isin(_neighbours(_codes(word)), vocabulary.neighbours))).tolist()
        parts += [word[i:j] for i, j in zip(cuts, cuts[1:])]
    return parts


def encode(texts: list[str], keys: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, end to end, and where each text's ids end."""
    words, ends = [], []
    for text in texts:
        words += _words(text, vocabulary)
        ends.append(len(words))
    if not words:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    distinct = list(dict.fromkeys(words))
    index = dict(zip(distinct, range(len(distinct))))
    which = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
    lattice = _Lattice(distinct, vocabulary)
    row, left = lattice.rank[which], lattice.sizes[which]  # ``left`` characters of each word are to be covered
    stops = np.concatenate([[0], np.cumsum(left)])  # of words, in the characters of all texts
    starts, ends = stops[[0, *ends[:-1]]], np.array(ends)
    text_of = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    here = stops[1:] - 1
    # A draw hashes the row's key with the position in its text.
    seed = keys.astype(np.int64).view(np.uint64)[text_of] * _FACTOR - starts[text_of].astype(np.uint64)
    piece_at, is_end = np.empty(stops[-1], np.int32), np.zeros(stops[-1], bool)
    while len(here):
        draw = _spread(seed + here.astype(np.uint64)) * 2.0**-64
        edge = lattice.first[lattice.column[left - 1] + row]
        far = np.flatnonzero(draw >= lattice.upto[edge])
        while len(far):
            edge[far] += 1
            far = far[draw[far] >= lattice.upto[edge[far]]]
        piece_at[here], is_end[here] = lattice.piece[edge], True
        length = lattice.length[edge]
        left = left - length
        more = left > 0
        row, left, here, seed = row[more], left[more], (here - length)[more], seed[more]
    place = np.flatnonzero(is_end)
    ids = piece_at[place]
    limits = np.searchsorted(place, stops[ends])
    other = np.flatnonzero(ids < 0)
    if len(other):
        codes = _codes("".join(texts))[place[other]]
        ids[other] = vocabulary.bytes_at[codes % np.uint64(256)]  # right for the ASCII characters, most of these
        wide = other[codes > 127]
        spelled = [vocabulary.bytes_at[list(chr(c).encode("utf-8", "surrogatepass"))] for c in codes[codes > 127].tolist()]
        if spelled:
            n = np.ones(len(ids), np.int64)
            n[wide] = list(map(len, spelled))
            first = np.concatenate([[0], np.cumsum(n)])
            ids, limits = np.repeat(ids, n), first[limits]
            ids[np.repeat(first[wide], n[wide]) + np.concatenate([np.arange(len(x)) for x in spelled])] = np.concatenate(spelled)
    return ids, limits


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that piece ids spell."""
    return b"".join(map(vocabulary.texts.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")


def _slices(sizes: list[int]) -> Iterator[tuple[int, int]]:
    first, total = 0, 0
    for i, n in enumerate(sizes):
        if total and total + n > SLICE:
            yield first, i
            first, total = i, 0
        total += n
    yield first, len(sizes)


def encoded(docs: DataFrame, key: Column, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, pieces, restored) of every row of ``docs``; ``key`` (long) seeds its draws.

    ``restored`` tells whether the pieces decode to the very text. A null text has null pieces, an empty one none. Rows with equal keys and
    texts are encoded alike.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(2).to_numpy(zero_copy_only=False)
            for a, b in _slices(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()):
                part = batch.slice(a, b - a)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids, ends = encode(texts, keys[a:b], vocabulary)
                missing = np.append(part.column(1).is_null().to_numpy(zero_copy_only=False), False)
                pieces = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32(), mask=missing), pa.array(ids, pa.int32()))
                restored = [decode(ids[i:j], vocabulary) == t for i, j, t in zip([0, *ends[:-1]], ends, texts)]
                yield pa.RecordBatch.from_arrays([part.column(0), pieces, pa.array(restored)], ["doc_id", "pieces", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.coalesce(key.cast("long"), F.lit(0)).alias("key")).mapInArrow(
        sample, f"doc_id {kind}, pieces array<int>, restored boolean"
    )


def decoded(pieces: str, vocabulary: Vocabulary) -> Column:
    """The text that a column of piece ids spells; null for null."""

    def spell(column: pa.Array) -> pa.Array:
        rows = (column[i].values for i in range(len(column)))
        return pa.array([None if x is None else decode(x.to_numpy(), vocabulary) for x in rows], pa.string())

    return F.arrow_udf(spell, "string")(F.col(pieces))
