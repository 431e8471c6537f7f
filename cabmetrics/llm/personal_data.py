"""Personal data in texts: exact formats, and further spans chosen by boosted trees.

Four kinds have an exact format and are always reported: e-mail addresses, IPv4 addresses,
payment card numbers (Luhn) and international phone numbers. Beyond these, generous
generators propose overlapping candidate spans: words that mix digits with letters, the values
within words (as in ``name=value`` or JSON without spaces), and longer groups of digits. Gradient-boosted trees judge each candidate by its format and context, and
those above a calibrated threshold are reported as kind ``other`` unless they overlap an exact
one; of overlapping ones the likeliest stays.

Offsets count code points, the end is exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.units import released

KINDS = ("email", "ip", "card", "phone", "other")

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs that start where no digit precedes: linear time on any text.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(done, at + 1))


def exact_spans(text: str) -> list[Span]:
    """Spans of the four exact formats, by kind as listed and then by start.

    Matches of a kind are the leftmost ones without overlap; those that fail the kind's test
    (parts up to 255, Luhn, number of digits) are dropped and not tried again shorter.
    """
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


# Proposals: words with a digit in them, whole and without their edges, values and groups of digits.
# A word over 200 characters is taken by its values: it may be a whole table without spaces.
_WORD = re.compile(r"(?<!\S)(?=[^\s0-9]*+[0-9])\S{6,200}(?!\S)")
# Of any length: what lies between white space, quotes, brackets, backslashes and any of & , : ; =
_VALUE = re.compile(r"(?<![!#-%*+./0-9?-Z^_a-z|~-])[!#-%*+./0-9?-Z^_a-z|~-]{6,}+")
_CORE = re.compile(r"[0-9A-Za-z](?:\S*[0-9A-Za-z])?")
_DIGIT = re.compile(r"[0-9]")
_GROUP = re.compile(r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9])++")

# Words before or after a value that say that it identifies or authorises someone.
_TELLING = frozenset(
    "account api card credential email iban id key login mail passport password passwd phone pin"
    " pwd secret ssn tel telephone token user".split()
)
_NEAR_WORD = re.compile(r"[A-Za-z]+")


def candidates(text: str) -> list[tuple[int, int]]:
    """Proposed spans, which may overlap."""
    found = set()
    for m in chain(_WORD.finditer(text), _VALUE.finditer(text)):
        core = _CORE.search(m[0]) if _DIGIT.search(m[0]) else None
        if core and core.end() - core.start() >= 6:
            found |= {(m.start() + core.start(), m.start() + core.end())}
    for m in _GROUP.finditer(text):
        if len(_digits(m[0])) >= 7:
            found.add(m.span())
    return sorted(found)


def describe(text: str, start: int, end: int) -> list[float]:
    """Format and context features of a candidate."""
    value = text[start:end]
    n, counts = len(value), Counter(value)
    digits = sum(c.isdigit() for c in value)
    letters = sum(c.isalpha() for c in value)
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    before, after = text[max(0, start - 24) : start], text[end : end + 12]
    near = {w.lower() for w in _NEAR_WORD.findall(before)[-2:]}
    return [
        n,
        digits,
        digits / n,
        letters / n,
        switches / n,
        sum(c in "abcdefABCDEF0123456789" for c in value) / n,
        sum(c in ".-_/ ()" for c in value),
        sum(c.isupper() for c in value) / n,
        -sum(k / n * log2(k / n) for k in counts.values()),
        float("@" in value),
        float(bool(near & _TELLING)),
        float(before.rstrip(" \"'")[-1:] in ("=", ":")),
        float(before[-1:] in ("\"", "'") and after[:1] == before[-1:]),
        float(before[-1:] == "+"),
    ]


def _silver(text: str, start: int, end: int, exact: list[Span]) -> int:
    """Training label: an exact match, a number as long as a card's, whose digits may be mistyped, or a
    long mixed value assigned to a telling name."""
    if any(a <= start and end <= b for _, a, b in exact):
        return 1
    if _CARD.fullmatch(text, start, end) and 13 <= len(_digits(text[start:end])) <= 19:
        return 1
    named = _NEAR_WORD.findall(text[max(0, start - 24) : start])[-1:]
    value = text[start:end]
    mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
    return int(mixed and end - start >= 16 and bool({w.lower() for w in named} & _TELLING))


@dataclass
class BoostedTrees:
    """Trees of fixed depth as arrays; ``threshold`` is calibrated on rows kept from training."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    threshold: float

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            while (inner := node < len(features)).all():
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, *, trees: int = 40, depth: int = 3, precision: float = 0.98) -> BoostedTrees:
    """Boost on the logistic loss; every fifth row is kept to calibrate the threshold.

    The threshold is the lowest at which the kept rows reach ``precision``. Without examples of
    both labels no candidate is ever selected.
    """
    inner = 2**depth - 1
    if len(set(y.tolist())) < 2:
        return BoostedTrees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), 2.0)
    kept = np.arange(len(y)) % 5 == 4
    tx, ty, total = x[~kept], y[~kept], np.zeros((~kept).sum())
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in tx.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, tx.T)], 1)
    all_features, all_cuts, all_leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = ty - p, p * (1 - p) + 1e-6
        node = np.zeros(len(ty), np.int64)
        features, cuts = np.zeros(inner, int), np.full(inner, np.inf)
        for at in range(inner):
            here = node == at
            best = 1e-9
            g, h = slope[here], curve[here]
            for f, e in enumerate(edges):
                left_g = np.bincount(binned[here, f], g, len(e) + 1).cumsum()[:-1]
                left_h = np.bincount(binned[here, f], h, len(e) + 1).cumsum()[:-1]
                gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1)
                if len(gain) and (gain := gain - g.sum() ** 2 / (h.sum() + 1)).max() > best:
                    best, features[at], cuts[at] = gain.max(), f, e[gain.argmax()]
            node[here] = 2 * at + 1 + (tx[here, features[at]] > cuts[at])
        leaf = node - inner
        leaves = 0.3 * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        total += leaves[leaf]
        all_features.append(features), all_cuts.append(cuts), all_leaves.append(leaves)
    model = BoostedTrees(np.array(all_features), np.array(all_cuts), np.array(all_leaves), 2.0)
    order = np.argsort(-(scores := model.score(x[kept])), kind="stable")
    right = np.cumsum(y[kept][order]) / np.arange(1, kept.sum() + 1)
    last = np.flatnonzero(np.r_[np.diff(scores[order]) < 0, True] & (right >= precision))
    if len(last):
        model.threshold = max(0.5, float(scores[order][last[-1]]))
    return model


def examples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features and training labels of all candidates in ``texts``."""
    x, y = [], []
    for text in texts:
        exact = exact_spans(text)
        for start, end in candidates(text):
            x.append(describe(text, start, end))
            y.append(_silver(text, start, end, exact))
    return np.array(x, float).reshape(len(x), -1 if x else 0), np.array(y, int)


def train(docs: DataFrame, text_column: str = "text", *, rows: int = 2000) -> BoostedTrees:
    """Fit on at most ``rows`` different texts that hold a number, drawn by a hash of the text.

    The hashes are ranked first, so no other text leaves its task.
    """
    texts = docs.select(F.col(text_column).alias("text")).where(F.col("text").rlike("[0-9]{3}"))
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(rows).agg(F.max("hash")).first()[0]
    drawn = hashed.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("text").alias("text"))
    return fit(*examples(sorted(row.text for row in drawn.collect())))


def all_spans(text: str | None, model: BoostedTrees) -> list[Span]:
    """Exact spans and those that the model adds, by kind as in ``KINDS`` and then by start."""
    if not text:
        return []
    exact = exact_spans(text)
    proposed = candidates(text)
    if not proposed:
        return exact
    taken, added = bytearray(len(text)), []
    for _, start, end in exact:
        taken[start:end] = b"\1" * (end - start)
    scores = model.score(np.array([describe(text, *span) for span in proposed], float))
    for i in np.argsort(-scores, kind="stable"):
        start, end = proposed[i]
        if scores[i] < model.threshold:
            break
        if 1 not in taken[start:end]:
            taken[start:end] = b"\1" * (end - start)
            added.append(("other", start, end))
    return exact + sorted(added)


def with_spans(docs: DataFrame, model: BoostedTrees, text_column: str = "text", to: str = "spans") -> DataFrame:
    """Add the spans of each text as an array of (kind, start, end)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in released(batches):
            found = [all_spans(t.as_py(), shared.value) for t in texts]
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in found], kind)

    return docs.withColumn(to, spans(F.col(text_column)))


def redact(text: str | None, spans: list[Span]) -> str | None:
    """Replace spans by their kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in sorted((a, b, kind) for kind, a, b in spans):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def redacted(docs: DataFrame, model: BoostedTrees, text_column: str = "text") -> DataFrame:
    """Replace the text column by its redacted form; a null text stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def cleaned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in released(batches):
            rows = [t.as_py() for t in texts]
            yield pa.array([redact(t, all_spans(t, shared.value)) for t in rows], pa.string())

    return docs.withColumn(text_column, cleaned(F.col(text_column)))
