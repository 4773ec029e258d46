"""Finding secrets in texts: fixed rules, and a small convolutional network.

The rules find assignments of passwords and keys, access keys and long
hexadecimal strings. The network looks at every candidate that no rule covers
whole: each run of 12 or more key characters, together with the text around
it, piece by piece where it is long.

It learns from the rules' findings, of which it sees the secret without the
keyword or prefix that gave it away, and from candidates that are plainly none:
words, numbers, dates, addresses and file names. As the rules know few kinds of
secrets, random keys of many kinds are also put in place of such words. Half of
all that sets the threshold, at which the demanded share of secrets is found.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "network")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: Runs made of words, small numbers and versions: plainly no secrets.
_PLAIN = re.compile(r"(?:(?:[A-Z]?[a-z]+\d{0,2}|[A-Z]+|v?\d{1,8})?[+/_.=-])*(?:[A-Z]?[a-z]+\d{0,2}|[A-Z]+|v?\d{1,8})?")

Span = tuple[int, int, str]

#: Characters of a candidate, and of the text before and behind it, that the network reads at a time.
INSIDE, AROUND = 48, 24
WIDTH = INSIDE + 2 * AROUND
FILTER, FILTERS = 5, 24


def rule_spans(text: str) -> list[Span]:
    """(start, end, kind) of what the rules find, in characters.

    Matches of one kind never overlap. A match that is too short is dropped
    after matching, so the text it covers is not searched again.
    """
    spans = []
    if ":" in text or "=" in text:
        spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    return spans + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of 12 or more key characters."""
    return [m.span() for m in _RUN.finditer(text)]


def pieces(start: int, end: int) -> list[tuple[int, int]]:
    """What the network reads of a candidate in turn; neighbouring pieces share half of their characters."""
    last = max(end - INSIDE, start)
    return [(at, min(at + INSIDE, end)) for at in (*range(start, last, INSIDE // 2), last)]


def covered(found: list[tuple[int, int]], spans: list[Span]) -> np.ndarray:
    """Whether each candidate lies within one span."""
    start, end = np.array(found, np.int64).reshape(-1, 2).T
    ordered = sorted(spans)
    reach = np.maximum.accumulate([0, *(s[1] for s in ordered)])
    return reach[np.searchsorted([s[0] for s in ordered], start, "right")] >= end


def overlap(found: list[tuple[int, int]], spans: list[Span]) -> np.ndarray:
    """Whether each candidate overlaps a span: more of them start before its end than end before its start."""
    start, end = np.array(found, np.int64).reshape(-1, 2).T
    starts, ends = (np.sort([s[k] for s in spans]) for k in (0, 1))
    return np.searchsorted(starts, end, "left") > np.searchsorted(ends, start, "right")


def _symbols() -> np.ndarray:
    """Classes of characters: letters by case, each digit class and sign of its own, others together."""
    table = np.full(129, 2, np.uint8)
    for code in range(128):
        c = chr(code)
        table[code] = 3 + "0123456789".find(c) // 5 if c.isdigit() else 2
    for k, c in enumerate("abcdefghijklmnopqrstuvwxyz"):
        table[ord(c)], table[ord(c.upper())] = 5 + k, 31 + k // 6
    for k, c in enumerate(" \n\"'=:+/_.-,@#"):
        table[ord(c)] = 36 + k
    return table


_SYMBOL = _symbols()
SYMBOLS = int(_SYMBOL.max()) + 1


def view(text: str, start: int, end: int) -> np.ndarray:
    """What the network sees of a piece: symbols before it, of it, and behind it; zero stands where they end."""
    inside = text[start:end]
    row = np.zeros(WIDTH, np.uint8)
    for at, part in ((AROUND - len(text[max(0, start - AROUND) : start]), text[max(0, start - AROUND) : start]), (AROUND, inside), (AROUND + INSIDE, text[end : end + AROUND])):
        if part:
            codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
            row[at : at + len(codes)] = _SYMBOL[np.minimum(codes, 128)]
    return row


@dataclass
class Network:
    """One convolution over characters, its largest responses before, in and behind the candidate, and a logistic unit.

    ``slope`` and ``offset`` calibrate the output to a probability.
    """

    kernel: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 0.5

    @classmethod
    def fresh(cls, seed: int) -> Network:
        draw = np.random.default_rng(seed)
        return cls(draw.normal(0, 0.2, (FILTER, SYMBOLS, FILTERS)), np.zeros(FILTERS), draw.normal(0, 0.1, 3 * FILTERS + 1))

    def _respond(self, views: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest responses (n, 3 * filters) and where they are."""
        n = WIDTH - FILTER + 1
        response = sum(kernel[views[:, k : k + n]] for k, kernel in enumerate(self.kernel.astype(np.float32))) + self.bias.astype(np.float32)
        parts = ((0, AROUND - 2), (AROUND - 2, AROUND + INSIDE - 2), (AROUND + INSIDE - 2, n))
        at = np.stack([response[:, a:b].argmax(1) + a for a, b in parts], 1)
        top = np.take_along_axis(response, at.reshape(len(views), -1, FILTERS), 1)
        return np.maximum(top, 0).reshape(len(views), -1), at.reshape(len(views), -1)

    def logits(self, views: np.ndarray) -> np.ndarray:
        parts = [self._respond(views[i : i + 256])[0] @ self.weights[:-1] + self.weights[-1] for i in range(0, len(views), 256)]
        return np.concatenate([np.zeros(0), *parts])

    def probability(self, views: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.logits(views) + self.offset)

    def learn(self, views: np.ndarray, labels: np.ndarray, rounds: int, rate: float, seed: int) -> None:
        """Gradient steps over small batches; only the places of the largest responses pass gradients on."""
        draw = np.random.default_rng(seed)
        for _ in range(rounds):
            order = draw.permutation(len(views))
            for batch in np.split(order, range(64, len(order), 64)):
                x, top = views[batch], None
                top, at = self._respond(x)
                error = (_sigmoid(top @ self.weights[:-1] + self.weights[-1]) - labels[batch]) / len(batch)
                back = error[:, None] * self.weights[:-1] * (top > 0)
                self.weights[:-1] -= rate * (top.T @ error + 1e-4 * self.weights[:-1])
                self.weights[-1] -= rate * error.sum()
                f = np.tile(np.arange(FILTERS), 3)
                np.add.at(self.bias, np.broadcast_to(f, back.shape), -rate * back)
                for k in range(FILTER):
                    np.add.at(self.kernel[k], (np.take_along_axis(x, at + k, 1), np.broadcast_to(f, back.shape)), -rate * back)

    def calibrate(self, views: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fits the probability and sets the threshold: one half, or less if ``recall`` of the true findings need it."""
        logits = self.logits(views)
        for _ in range(200):
            p = _sigmoid(self.slope * logits + self.offset)
            self.slope -= 0.1 * float(np.mean((p - labels) * logits))
            self.offset -= 0.1 * float(np.mean(p - labels))
        true = np.sort(self.probability(views[labels == 1]))
        self.threshold = min(float(true[int((1 - recall) * len(true))]), 0.5) if len(true) else 1.1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _drawn_key(draw: random.Random) -> str:
    """A random key, some behind a short name as issuers put it."""
    hexes, letters = "0123456789abcdef", string.ascii_letters
    alphabet = draw.choice([hexes, hexes.upper(), letters, letters + string.digits, letters + string.digits, string.ascii_lowercase + string.digits,
                            string.ascii_uppercase + string.digits, letters + string.digits + "+/", letters + string.digits + "-_."])
    name = "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 4))) + draw.choice("_-") if draw.random() < 0.3 else ""
    return name + "".join(draw.choices(alphabet, k=draw.randint(12, INSIDE)))


def _drawn_name(words: list[str], draw: random.Random) -> str:
    """Words and small numbers joined as in paths, addresses, dates and versions."""
    number = lambda: str(draw.randint(0, draw.choice([9, 99, 2050])))
    parts = [draw.choice(words) if draw.random() < 0.7 else number() for _ in range(draw.randint(3, 7))]
    return draw.choice("/_.-=").join(parts if draw.random() < 0.8 else [number() for _ in range(5)])


def fit(findings: pd.DataFrame, recall: float = 0.98, rounds: int = 12, seed: int = 7) -> Network:
    """A network trained on ``findings`` (before, inside, behind, label), of which every second one only calibrates it.

    Around each finding that is no secret, a random key stands as another that
    is one, and a made-up name as another that is none. Without findings of
    label 0 the network finds nothing.
    """
    network, draw = Network.fresh(seed), random.Random(seed)
    plain = findings[findings["label"] == 0]
    if plain.empty:
        network.threshold = 1.1
        return network
    rows = list(findings.sort_values(["label", "before", "inside", "behind"]).itertuples(index=False, name=None))
    words = sorted({w for run in plain["inside"] for w in re.findall("[A-Za-z]{2,12}", run)} or {"a"})
    for before, _, behind, label in list(rows):
        if label == 0:
            rows += [(before, _drawn_key(draw), behind, 1), (before, _drawn_name(words, draw), behind, 0)]
    views = np.stack([view(a + b + c, len(a), len(a) + len(b[:INSIDE])) for a, b, c, _ in rows])
    labels = np.array([float(row[3]) for row in rows])
    order = np.random.default_rng(seed).permutation(len(labels))
    network.learn(views[order[::2]], labels[order[::2]], rounds, 0.2, seed)
    network.calibrate(views[order[1::2]], labels[order[1::2]], recall)
    return network


def rule_labelled(docs: DataFrame, most: int) -> pd.DataFrame:
    """Findings (before, inside, behind, label) with the text around them: secrets by the rules, and runs that are plainly none.

    The keyword or prefix by which a rule found a secret is left out. At most
    ``most`` of each label are taken, by a hash, from all documents.
    """
    around = lambda text, cut, start, end: (text[max(0, cut - AROUND) : cut], text[start:end], text[end : end + AROUND])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                spans, found = rule_spans(text), candidates(text)
                for start, end, kind in spans:
                    secret = _ASSIGN.match(text, start, end).start(2) if kind == "assign" else start + 4 * (kind == "access")
                    rows.append((*around(text, start, secret, end), 1))
                if found:
                    rows += [(*around(text, a, a, b), 0) for (a, b), known in zip(found, overlap(found, spans)) if not known and _PLAIN.fullmatch(text, a, b)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns[:3]), pa.array(columns[3], pa.int32())], ["before", "inside", "behind", "label"])

    found = docs.where("text is not null").select("text").mapInArrow(label, "before string, inside string, behind string, label int")
    row = F.struct(F.xxhash64("before", "inside", "behind").alias("order"), "before", "inside", "behind")
    by_label = [found.where(F.col("label") == y).select("label", row.alias("first")).orderBy("first").limit(most) for y in (0, 1)]
    return by_label[0].union(by_label[1]).select("first.before", "first.inside", "first.behind", "label").toPandas()


def find(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, rule_spans, spans) of every row of ``docs``, spans as structs of start, end and kind.

    Positions count characters; ends are exclusive. ``spans`` holds the
    rules' spans and the candidates not within them that the network takes for
    secrets, for any piece of theirs. A null text counts as empty; repeated
    rows are searched each, and an empty table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        by_place = lambda s: (s[0], KINDS.index(s[2]), s[1])
        as_rows = lambda rows: pa.array([[dict(zip(("start", "end", "kind"), s)) for s in sorted(x, key=by_place)] for x in rows], span)
        for batch in batches:
            ruled, views, places = [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ruled.append(rule_spans(text or ""))
                found = candidates(text or "")
                for (a, b), known in zip(found, covered(found, ruled[-1]) if found else []):
                    if not known:
                        cut = pieces(a, b)
                        views += [view(text, *piece) for piece in cut]
                        places += [(i, a, b)] * len(cut)
            every = [list(x) for x in ruled]
            if views:
                hits = {place for place, p in zip(places, network.probability(np.stack(views))) if p >= network.threshold}
                for i, a, b in hits:
                    every[i].append((a, b, "network"))
            yield pa.RecordBatch.from_arrays([batch.column(0), as_rows(ruled), as_rows(every)], ["doc_id", "rule_spans", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<start: long, end: long, kind: string>>"
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, rule_spans {spans}, spans {spans}")
