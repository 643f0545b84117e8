"""Score documents for toxicity with a weighted lexicon learned from labelled ones.

Texts are folded first, so that look-alike letters of other scripts and digits
in place of letters do not hide a word. Accents stay: they tell words of
different languages apart. One Aho-Corasick automaton then finds all lexicon
terms and exceptions in a single pass over the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.llm.words import worker_tables

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = str.maketrans(
    "абвгеикмнорстухьѕіјԁԛԝ" "αβεηικνορτυχω" "｜",
    "a6brenkmhopctyxbsijdqw" "aβεnikvoptuxω" "l")
#: Digits and signs used in place of letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
_OTHER_SCRIPT = re.compile("[Ͱ-ԯ＀-￯]")
_PLAIN = bytearray(b" " * 128 + bytes(range(128, 256)))
for _letter in range(97, 123):
    _PLAIN[_letter] = _letter
_FOLDED = bytes(_PLAIN)
_INSIDE = re.compile("(?<=[a-z])[013457@$!8]+(?=[a-z])|(?<![^ \n])[013457@$8]+(?=[a-z]{2})")
PREFIX_LETTERS = range(4, 13)
COUNTED_AT_ONCE = 100_000


def fold(text: str | None) -> str:
    """Lower-case words between single or more spaces; one character per UTF-8 byte."""
    text = (text or "").lower()
    if _OTHER_SCRIPT.search(text):
        text = text.translate(LOOK_ALIKES)
    text = _INSIDE.sub(lambda m: "".join(STAND_INS[c] for c in m[0]), text)
    return f" {text} ".encode().translate(_FOLDED).decode("latin-1")


def terms_of(folded: str) -> set[str]:
    """A text's words and the beginnings of its longer words, each after a space."""
    terms = set()
    for word in set(folded.split()):
        terms.add(f" {word} ")
        terms.update(f" {word[:n]}" for n in PREFIX_LETTERS if n < len(word))
    return terms


@dataclass(frozen=True)
class Lexicon:
    """Weights of toxic terms, exceptions that cancel a term inside them, and the score's coefficients."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    bias: float = -3.0
    slope: float = 3.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        found.make_automaton()
        return found


def weigh(automaton: ahocorasick.Automaton, folded: str) -> float:
    """Sum of the terms' weights, those inside an exception left out."""
    if not len(automaton):
        return 0.0
    hits = sorted((end - length + 1, -end, weight) for end, (length, weight) in automaton.iter(folded))
    total, covered = 0.0, -1
    for _, end, weight in hits:  # by start, longest first: an exception around a term comes before it
        if not weight:
            covered = max(covered, -end)
        elif -end > covered:
            total += weight
    return total


def density(weight: float, folded: str) -> float:
    """Weight per text length; the square root keeps one term visible in a long text."""
    return weight / math.sqrt(1 + len(folded) / 1000)


def labelled_sample(documents: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """``text, toxic`` of about ``sample`` labelled documents, the same ones in every run."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    share = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return staged(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"),
                  "labelled-sample")


def learn_lexicon(documents: DataFrame, labels: DataFrame, sample: int = 20_000, least_share: float = 0.01,
                  least_odds: float = 12.0) -> Lexicon:
    """Learn terms that mark toxic documents.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic``
    (0 or 1; other rows are left out). Learning uses about ``sample`` labelled documents,
    chosen by a hash of doc_id. A term is kept if at least ``least_share`` of the toxic
    documents, and three, have it and its odds of marking a toxic document are at least
    ``least_odds`` times the average; the shortest beginning of a word that qualifies
    stands for all longer ones. Words under a kept beginning that clean documents use
    become exceptions. All terms that often enough mark toxic documents are weighed; there
    are at most 1 / ``least_share`` times as many as a toxic document of the sample has.
    """
    rows = labelled_sample(documents, labels, sample)

    def counted(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"term": pa.array(list(seen), pa.string()),
                                           "documents": pa.array(list(seen.values()), pa.int64())})

    def count(toxic: int, known: frozenset[str] | None) -> Counter:
        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            worker_tables.clear()
            seen = Counter()
            for batch in batches:
                for text in batch.column(0):
                    terms = terms_of(fold(text.as_py()))
                    seen.update(terms if known is None else terms & known)
                    if len(seen) > COUNTED_AT_ONCE:
                        yield counted(seen)
                        seen = Counter()
            yield counted(seen)
        found = (rows.where(F.col("toxic") == toxic).select("text").mapInArrow(tally, "term string, documents long")
                 .groupBy("term").agg(F.sum("documents").alias("documents"))
                 .where(F.col("documents") >= (least if known is None else 1)))
        return Counter(dict(found.collect()))

    totals = dict(rows.groupBy("toxic").count().collect())
    least = max(3, least_share * totals.get(1, 0))
    toxic = count(1, None)
    clean = count(0, frozenset(toxic))
    clean_share, toxic_share = totals.get(0, 0) + 1, totals.get(1, 0) + 1

    def odds(term: str) -> float:
        return (toxic[term] / toxic_share) / ((clean[term] + 0.5) / clean_share)

    weights, exceptions = {}, set()
    for term in sorted(toxic, key=lambda t: (len(t), t)):
        beginnings = (term[:n] for n in range(1 + PREFIX_LETTERS[0], len(term)))
        if any(b in weights for b in beginnings):
            if odds(term) < 1:
                exceptions.add(term)
        elif odds(term) >= least_odds:
            weights[term] = round(math.log(odds(term)), 3)
    return _calibrated(rows, Lexicon(weights, frozenset(exceptions)))


def _calibrated(rows: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit bias and slope of the logistic score on a thousand-bin histogram of the sample."""
    bins = (_scored(rows.select("toxic", "text"), lexicon, "toxic int").where("toxic is not null")
            .groupBy(F.round("density", 2).alias("at"), "toxic").count().collect())
    if len({b.toxic for b in bins}) < 2:
        return lexicon
    at, toxic, count = (np.array(c, float) for c in zip(*bins))
    x = np.stack([np.ones_like(at), np.sqrt(at)], axis=1)

    def loss(fit: np.ndarray) -> float:
        return float(count @ np.logaddexp(0, (1 - 2 * toxic) * (x @ fit)) + 0.05 * fit @ fit)

    fit = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (count * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (count * (toxic - p)) - 0.1 * fit)
        while np.abs(step).max() > 1e-6 and loss(fit + step) > loss(fit):
            step /= 2
        fit += step
        if np.abs(step).max() <= 1e-6:
            break
    return Lexicon(lexicon.weights, lexicon.exceptions, float(fit[0]), float(fit[1]))


def _scored(rows: DataFrame, lexicon: Lexicon, key: str) -> DataFrame:
    """The rows' first column with the density and score of the text in their second."""
    name = key.split()[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = []
            for text in batch.column(1):
                folded = fold(text.as_py())
                found.append(density(weigh(automaton, folded), folded))
            found = np.array(found, float)
            scores = 1 / (1 + np.exp(-np.clip(lexicon.bias + lexicon.slope * np.sqrt(found), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array(scores)],
                                             [name, "density", "score"])
    return rows.mapInArrow(score, f"{key}, density double, score double")


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for likelier toxic) of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts, and texts without a lexicon term, get the lowest score. Repeated rows
    are scored each. An empty table gives an empty table.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _scored(rows, lexicon, "doc_id long").select("doc_id", "score")
