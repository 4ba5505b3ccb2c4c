"""Language-model scores of documents by a hashed maximum-entropy model.

The next word is predicted in two factors. Its class follows from the words before it by
a softmax over hashed features: the word before, the classes of the two words before, and
the word before that one (a skip). Within its class a word has its share of the class's
training tokens. Classes hold frequent words of like left neighbours and like frequency;
all other words form one class of their own.

Word counts cover all training documents and stay distributed: only the ``HEAD`` most
frequent words are held by every task, the counts of the others are joined. The softmax
weights are trained by gradient steps within partitions, whose results are averaged
between rounds. Every training document takes part in one round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.llm.stored import row_and, stored
from idresolve.llm.textarrays import BYTE_VALUES, MULTIPLIER, mix, texts, word_hashes

HEAD = 1 << 17
#: Words between classes: groups of like left neighbours times bands of frequency, and the rest.
GROUPS, BANDS = 12, 4
CLASSES = GROUPS * BANDS + 1
FEATURES = 1 << 13
ROUNDS = 2
BATCH = 1 << 11
SIGNS = 8
END = mix(BYTE_VALUES[:1])


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words by hash with count and class, and the totals over all training tokens."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    distinct: int

    @property
    def rest(self) -> tuple[int, int]:
        """Tokens and distinct words outside the head."""
        return self.tokens - int(self.counts.sum()), self.distinct - len(self.words)

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Position of each token's word in the head, or -1."""
        if not len(self.words):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, -1)


def document_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end token after each text, and the text bounds among them."""
    words, bounds = word_hashes(data, offsets)
    out = np.full(len(words) + len(offsets) - 1, END[0], np.uint64)
    out[np.arange(len(words)) + np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))] = words
    return out, bounds + np.arange(len(offsets))


def before(values: np.ndarray, bounds: np.ndarray, back: int, start: int) -> np.ndarray:
    """The value ``back`` places earlier in the same text, or ``start``."""
    out = np.full(len(values), start, values.dtype)
    out[back:] = values[: max(len(values) - back, 0)]
    for k in range(back):
        at = bounds[:-1] + k
        out[at[at < bounds[1:]]] = start
    return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice and word: its count, and sums of random signs of the words before it."""
    for batch in batches:
        for _, _, data, offsets in texts(batch.column(0)):
            tokens, bounds = document_tokens(data, offsets)
            order = np.argsort(tokens, kind="stable")
            ranked = tokens[order]
            first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, np.int64)
            left = mix(before(tokens, bounds, 1, 0) + MULTIPLIER)[order]
            signs = [
                np.add.reduceat(((left >> np.uint64(k)) & np.uint64(1)).astype(np.int32) * 2 - 1, first) if len(first) else first
                for k in range(SIGNS)
            ]
            columns = [ranked[first].view(np.int64), np.diff(np.append(first, len(ranked))), *signs]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["word", "n", *(f"s{k}" for k in range(SIGNS))])


def _classes(counts: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Class of each word: a group by k-means over its neighbours' signs, and a band of like total counts."""
    if not len(counts):
        return np.zeros(0, np.int64)
    points = signs / (counts[:, None] + 5.0)
    centre = points[np.argsort(-counts, kind="stable")[: 40 * GROUPS : 40]]
    for _ in range(15):
        near = np.argmin((centre**2).sum(axis=1) - 2 * points @ centre.T, axis=1)
        mass = np.bincount(near, counts, len(centre))
        sums = np.stack([np.bincount(near, points[:, k] * counts, len(centre)) for k in range(SIGNS)], axis=1)
        centre = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1)[:, None], centre)
    order = np.lexsort((-counts, near))
    total = np.cumsum(counts[order]) - counts[order]
    begins = np.searchsorted(near[order], np.arange(GROUPS))
    inside = total - total[np.minimum(begins, len(total) - 1)][near[order]]
    band = np.minimum(inside * BANDS // np.maximum(np.bincount(near, counts, GROUPS)[near[order]], 1), BANDS - 1)
    out = np.empty(len(counts), np.int64)
    out[order] = near[order] * BANDS + band.astype(np.int64)
    return out


def features(tokens: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Hashed features of every position: bigram, pair of classes, skip."""
    one = before(tokens, bounds, 1, 1)
    two = before(tokens, bounds, 2, 2)
    pair = before(classes, bounds, 1, CLASSES) * (CLASSES + 1) + before(classes, bounds, 2, CLASSES)
    seeds = np.array([3, 5, 7], np.uint64)
    mixed = [mix(x * MULTIPLIER + s) for x, s in zip((one, pair.astype(np.uint64), two), seeds, strict=True)]
    return np.stack([x >> np.uint64(64 - 13) for x in mixed], axis=1).astype(np.int64)


def _softmax(weights: np.ndarray, index: np.ndarray) -> np.ndarray:
    logits = weights.take(index[:, 0], axis=0)
    logits += weights.take(index[:, 1], axis=0)
    logits += weights.take(index[:, 2], axis=0)
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _gradient_steps(batches: Iterator[pa.RecordBatch], vocabulary, weights) -> Iterator[pa.RecordBatch]:
    """Adaptive gradient steps over this partition's texts, from the shared weights."""
    words, now = vocabulary.value, weights.value.copy()
    scale, tokens_seen = np.full((FEATURES, 1), 1e-2, np.float32), 0
    for batch in batches:
        for _, _, data, offsets in texts(batch.column(0)):
            tokens, bounds = document_tokens(data, offsets)
            place = words.places(tokens)
            classes = np.where(place >= 0, words.classes[place], CLASSES - 1) if len(words.words) else np.full(len(tokens), CLASSES - 1)
            index = features(tokens, bounds, classes)
            for low in range(0, len(tokens), BATCH):
                own, target = index[low : low + BATCH], classes[low : low + BATCH]
                error = -_softmax(now, own)
                error[np.arange(len(target)), target] += 1
                flat = own.ravel()
                order = np.argsort(flat.astype(np.uint16), kind="stable")
                ranked = flat[order]
                first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
                # sums over equal features as differences of a running sum
                running = np.cumsum(error.take(order // own.shape[1], axis=0), axis=0)
                slope = np.diff(running[np.append(first[1:], len(flat)) - 1], axis=0, prepend=np.float32(0))
                at = ranked[first]
                scale[at, 0] += np.einsum("ij,ij->i", slope, slope) / CLASSES
                now[at] += 0.15 * slope / np.sqrt(scale[at])
            tokens_seen += len(tokens)
    if tokens_seen:
        row = pa.array([x.tobytes() for x in now], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(np.full(FEATURES, tokens_seen)), row], ["feature", "n", "row"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted sums of the rows of each feature in this partition."""
    total, n = np.zeros((FEATURES, CLASSES)), np.zeros(FEATURES)
    for batch in batches:
        feature, seen = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        rows = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.float32).reshape(-1, CLASSES)
        np.add.at(total, feature, rows * seen[:, None])
        np.add.at(n, feature, seen)
    some = np.flatnonzero(n)
    rows = pa.array([x.tobytes() for x in (total[some] / n[some, None]).astype(np.float32)], pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array(some), rows], ["feature", "row"])


def count_words(train: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n, s0..)``: every training word's hash, count and neighbour signs."""
    schema = "word long, n long, " + ", ".join(f"s{k} long" for k in range(SIGNS))
    counted = train.select(text).mapInArrow(_count_words, schema)
    return stored(counted.groupBy("word").agg(*[F.sum(c).alias(c) for c in counted.columns[1:]]))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    # all words from some frequency on, at most HEAD of them
    step = F.floor(16 * F.log2("n"))
    tokens, distinct, least = 0, 0, None
    for level, n, words in sorted(counts.groupBy(step).agg(F.sum("n"), F.count(F.lit(1))).collect(), reverse=True):
        tokens, distinct = tokens + n, distinct + words
        least = level if distinct <= HEAD else least
    frequent = counts.where(step >= least).collect() if least is not None else []
    head = np.array([tuple(r) for r in frequent], np.int64).reshape(-1, 2 + SIGNS)
    words = np.ascontiguousarray(head[:, 0]).view(np.uint64)
    order = np.argsort(words)
    head = head[order]
    return Vocabulary(words[order], head[:, 1], _classes(head[:, 1], head[:, 2:]), tokens, distinct)


def train_weights(train: DataFrame, vocabulary, text: str = "text") -> np.ndarray:
    """Softmax weights ``(FEATURES, CLASSES)`` from one pass over all training texts, in ``ROUNDS`` parts."""
    context = train.sparkSession.sparkContext
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    for k in range(ROUNDS):
        part = train.where(F.pmod(F.xxhash64(text), F.lit(ROUNDS)) == k).select(text)
        steps = partial(_gradient_steps, vocabulary=vocabulary, weights=context.broadcast(weights))
        rows = part.mapInArrow(steps, "feature long, n long, row binary").repartition(16, "feature")
        weights = weights.copy()
        for r in rows.mapInArrow(_average, "feature long, row binary").toLocalIterator():
            weights[r.feature] = np.frombuffer(r.row, np.float32)
    return weights


def _score(batches: Iterator[pa.RecordBatch], vocabulary, weights) -> Iterator[pa.RecordBatch]:
    words, softmax = vocabulary.value, weights.value
    rest_tokens, rest_words = words.rest
    share = np.bincount(words.classes, words.counts, CLASSES)
    inside = np.log10(words.counts / share[words.classes]) if len(words.counts) else np.zeros(0)
    plain = np.log10(words.counts + 1.0)
    for batch in batches:
        for first, end, data, offsets in texts(batch.column(1)):
            tokens, bounds = document_tokens(data, offsets)
            place = words.places(tokens)
            known = place >= 0
            classes = np.full(len(tokens), CLASSES - 1)
            base, score = np.zeros(len(tokens)), np.full(len(tokens), -np.log10(rest_tokens + rest_words + 1.0))
            classes[known] = words.classes[place[known]]
            base[known], score[known] = plain[place[known]], inside[place[known]]
            index = features(tokens, bounds, classes)
            for low in range(0, len(tokens), BATCH):
                chance = _softmax(softmax, index[low : low + BATCH])
                score[low : low + BATCH] += np.log10(chance[np.arange(len(chance)), classes[low : low + BATCH]] + 1e-30)
            sums = [np.add.reduceat(x, bounds[:-1]) for x in (known.astype(np.int64), base, score)]
            others = np.append(0, np.cumsum(~known))[bounds].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, end - first),
                    pa.array(np.diff(bounds), pa.int64()),
                    *(pa.array(x) for x in sums),
                    pa.ListArray.from_arrays(pa.array(others), pa.array(tokens[~known].view(np.int64))),
                ],
                ["row", "n_tokens", "n_known", "base", "score", "others"],
            )


def score_texts(docs: DataFrame, train: DataFrame, text: str = "text") -> DataFrame:
    """Score every text of ``docs`` with a model of the texts of ``train``.

    Returns ``row`` (a struct of the other columns), ``n_tokens`` (words and one end),
    ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (add-one unigram)
    and ``score``, both log10 probabilities of the whole text. A null text is an empty
    one: a single end. With nothing to train on, all words are unknown.
    """
    context = docs.sparkSession.sparkContext
    counts = count_words(train, text)
    head = build_vocabulary(counts)
    vocabulary = context.broadcast(head)
    weights = context.broadcast(train_weights(train, vocabulary, text))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    keyed = docs.select(F.struct(F.struct(*others).alias("row"), F.xxhash64(*others, text).alias("key")).alias("row"), text)
    schema = row_and(keyed, "n_tokens long, n_known long, base double, score double, others array<long>")
    scored = stored(keyed.mapInArrow(partial(_score, vocabulary=vocabulary, weights=weights), schema))
    # counts of the words outside the head; averages, so that repeated rows do not add up
    rare = scored.select("row.key", F.explode("others").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("key").agg(
        F.avg(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("log"), F.avg(F.col("n").isNotNull().cast("int")).alias("known")
    )
    n = F.size("others")
    log = F.coalesce(F.col("log") * n, F.lit(0.0))
    floor = float(np.log10(head.tokens + head.distinct + 1))
    return scored.withColumn("key", F.col("row.key")).join(rare, "key", "left").select(
        F.col("row.row").alias("row"),
        "n_tokens",
        (F.col("n_known") + F.coalesce(F.round(F.col("known") * n), F.lit(0)).cast("long")).alias("n_known"),
        F.lit(head.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + log - F.col("n_tokens") * F.lit(floor)).alias("base_score"),
        (F.col("score") + log).alias("score"),
    )
