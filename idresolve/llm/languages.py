"""Languages of a text as a mixture, from letter n-grams.

Every labelled text adds to its language's trigram counts. A document is a mixture of
languages: each of its words comes from one of them, with the likelihood of the word's
trigrams, and expectation-maximisation finds the proportions. Of the nested sets of its
strongest languages the one with the best penalised likelihood is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.llm.stored import row_and
from idresolve.llm.textarrays import LOWER, texts

BUCKETS = 1 << 15
ROUNDS = 8
#: Cost of one more language, in natural log units for each doubling of the words.
PENALTY = 1.0

#: Letters keep their bytes (A-Z lower-cased); all other ASCII is a word break.
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def word_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets in order, where each word's begin, and the words before each text."""
    size = np.diff(offsets)
    padded = np.full(len(data) + len(size) + 2, 32, np.uint32)
    at = np.arange(len(data)) + np.repeat(np.arange(len(size)), size) + 1
    padded[at] = LETTERS[data]
    code = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(0x9E3779B1) >> np.uint32(17)
    letter = padded[1:-1] != 32
    first = np.flatnonzero(letter & (padded[:-2] == 32))
    kept = np.cumsum(letter)
    return code[letter], kept[first] - 1, np.searchsorted(first, offsets + np.arange(len(offsets)))


def _count(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(names), BUCKETS), np.int64)
    for batch in batches:
        label = np.array([names.index(x) for x in batch.column(0).to_pylist()], np.int64)
        for first, end, data, offsets in texts(batch.column(1)):
            grams, starts, bounds = word_grams(data, offsets)
            sizes = np.diff(np.append(starts, len(grams)))
            of_word = np.repeat(label[first:end], np.diff(bounds))
            counts += np.bincount(np.repeat(of_word, sizes) * BUCKETS + grams, minlength=counts.size).reshape(counts.shape)
    language, gram = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(gram), pa.array(counts[language, gram])], ["language", "gram", "n"])


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Language names and their log trigram probabilities, counted over all labelled texts.

    The model has a fixed size for each language; rows without a label are left out.
    """
    labelled = labelled.where(F.col(lang).isNotNull()).select(lang, text)
    names = sorted(r[0] for r in labelled.select(lang).distinct().collect())
    counts = np.full((len(names), BUCKETS), 0.1)
    if names:
        rows = labelled.mapInArrow(partial(_count, names=names), "language long, gram long, n long")
        for r in rows.groupBy("language", "gram").agg(F.sum("n").alias("n")).toLocalIterator():
            counts[r.language, r.gram] += r.n
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def mixture(grams: np.ndarray, starts: np.ndarray, bounds: np.ndarray, logp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text the languages' proportions and which belong to the selected set."""
    n, k = len(bounds) - 1, len(logp)
    words = np.diff(bounds)
    share, chosen = np.full((n, k), 1 / k), np.ones((n, k), bool)
    some = np.flatnonzero(words)
    if not len(some):
        return share, chosen
    like = np.stack([np.add.reduceat(row[grams], starts) for row in logp])
    like = np.exp(np.maximum(like - like.max(axis=0), -40))
    begins, sizes = bounds[:-1][some], words[some]
    pi = share[some].T
    for _ in range(ROUNDS):
        joint = np.repeat(pi, sizes, axis=1) * like
        joint /= joint.sum(axis=0)
        pi = np.add.reduceat(joint, begins, axis=1) / sizes
    order = np.argsort(-pi, axis=0, kind="stable")
    rank = np.argsort(order, axis=0, kind="stable")
    best, size = np.full(len(some), -np.inf), np.ones(len(some), np.int64)
    for s in range(1, k + 1):
        part = np.where(rank < s, pi, 0)
        part = part / part.sum(axis=0)
        fit = np.add.reduceat(np.log((np.repeat(part, sizes, axis=1) * like).sum(axis=0) + 1e-30), begins)
        fit -= PENALTY * (s - 1) * np.log2(sizes + 1)
        size, best = np.where(fit > best, s, size), np.maximum(fit, best)
    inside = rank < size
    part = np.where(inside, pi, 0)
    share[some], chosen[some] = (part / part.sum(axis=0)).T, inside.T
    return share, chosen


def _identify(batches: Iterator[pa.RecordBatch], names: list[str], logp: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        usable = np.array(batch.column(2).fill_null(False).to_pylist(), bool)
        for first, end, data, offsets in texts(batch.column(1)):
            share, chosen = mixture(*word_grams(data, offsets), logp)
            found = [
                sorted(((float(share[i, j]), names[j]) for j in np.flatnonzero(chosen[i])), key=lambda x: (-x[0], x[1])) if ok else []
                for i, ok in enumerate(usable[first:end])
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, end - first),
                    pa.array([x[0][1] if x else "und" for x in found], pa.string()),
                    pa.array([min(x[0][0], 1.0) if x else 0.0 for x in found], pa.float64()),
                    pa.array([[name for _, name in x] for x in found], pa.list_(pa.string())),
                ],
                ["row", "lang_pred", "score", "languages"],
            )


def identify_languages(docs: DataFrame, names: list[str], logp: np.ndarray, text: str = "text") -> DataFrame:
    """``row`` (a struct of the other columns), ``lang_pred``, ``score`` (its share) and the selected ``languages``.

    A null text, one without a letter, and any text when no language was learned give
    ``und``, score 0 and no languages. Repeated rows get equal results.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
    rows = docs.select(others, F.col(text), F.col(text).rlike(r"\p{L}") & F.lit(bool(names)))
    schema = row_and(rows, "lang_pred string, score double, languages array<string>")
    if not names:
        logp = np.zeros((1, BUCKETS), np.float32)
    return rows.mapInArrow(partial(_identify, names=names or ["und"], logp=logp), schema)
