"""Toxic passages by a linear-chain conditional random field over words.

Labels mark whole documents, so the training words are labelled first: a word of a
toxic document counts as toxic when its form, or its beginning, keeps to toxic
documents. The field has two states and hashed features of each word. Chains are
blocks of ``CHAIN`` words that cover the whole text; forward-backward gives every word
the probability of being toxic, and a document's score is that of its likeliest word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.llm.stored import row_and
from idresolve.llm.textarrays import BYTE_VALUES, LOWER, SPACE, mix, prefix_sums, run_hashes, texts

BITS = 22
CHAIN = 64
EPOCHS = 30
#: Labelled documents that training reads at most, by label; the choice follows a hash of the id.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1000, 2000
#: A form is toxic if clean documents hardly hold it and chance would put it into that many places
#: of toxic ones alone with a probability below exp(-SURPRISE). Places after the same word count
#: once, so that copies of a toxic document do not make all its words toxic.
SURPRISE = 11.0
#: Besides every chain with a toxic word, training takes one in so many of the others.
OTHER_CHAINS = 8

#: White space and ASCII punctuation separate words here, so that "idiot," is "idiot".
BREAKS = SPACE.copy()
BREAKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights of the toxic state, and the log weights of moving between the states."""

    weights: np.ndarray
    moves: np.ndarray


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and of its first 4 and 5 bytes, its byte range, and the text bounds."""
    # a byte is taken as a word's first when a break or a text's start lies before it
    inside = ~BREAKS[data]
    before = np.append(False, inside[:-1])[: len(inside)]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.append(inside[1:], False)[: len(inside)]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    sums = prefix_sums(BYTE_VALUES[LOWER[data]])
    kinds = [run_hashes(sums, starts, np.minimum(ends, starts + size)) ^ np.uint64(size) for size in (4, 5)]
    features = np.stack([run_hashes(sums, starts, ends), *kinds], axis=1)
    return features, starts, ends, np.searchsorted(starts, offsets)


def chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of the blocks that cover every text."""
    words = np.diff(bounds)
    blocks = -(-words // CHAIN)
    k = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    first = np.repeat(bounds[:-1], blocks) + k * CHAIN
    return first, np.minimum(CHAIN, np.repeat(bounds[1:], blocks) - first)


def marginals(emission: np.ndarray, first: np.ndarray, length: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word the chance of the toxic state, and the expected number of each move (forward-backward)."""
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    step, odds = np.exp(moves), np.exp(np.clip(emission, -30, 30))
    forward, backward = np.ones((2, len(emission))), np.ones((2, len(emission)))
    longest = int(length[0]) if len(length) else 0
    alive = [int(np.searchsorted(-length, -t, side="left")) for t in range(longest + 1)]
    for t in range(longest):
        at = first[: alive[t]]
        if t:
            before = forward[:, at - 1]
            forward[:, at] = step.T @ before
        forward[1, at] *= odds[at]
        forward[:, at] /= forward[:, at].sum(axis=0)
        first = np.concatenate([at + 1, first[alive[t] :]])
    first = first - length
    for t in range(longest - 2, -1, -1):
        at = first[: alive[t + 1]] + t
        after = backward[:, at + 1].copy()
        after[1] *= odds[at + 1]
        after = step @ after
        backward[:, at] = after / after.sum(axis=0)
    both = forward * backward
    starts = np.zeros(len(emission) + 1, bool)
    starts[first] = True
    at = np.flatnonzero(~starts[1:-1]) if len(emission) > 1 else np.zeros(0, np.int64)
    ahead = backward[:, at + 1]
    ahead[1] *= odds[at + 1]
    pair = lambda a, b: forward[a, at] * ahead[b] * step[a, b]
    total = sum(pair(a, b) for a in (0, 1) for b in (0, 1))
    used = np.array([[(pair(a, b) / total).sum() for b in (0, 1)] for a in (0, 1)])
    return both[1] / both.sum(axis=0), used


def _hashed(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - BITS)).astype(np.int64)


def train(sample: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit the field to the sampled texts by gradient ascent on the likelihood of the word labels."""
    parts = [word_features(data, offsets) for _, _, data, offsets in texts(pa.array(sample, pa.string()))]
    features = np.concatenate([p[0] for p in parts]) if parts else np.zeros((0, 3), np.uint64)
    bounds = np.append(0, np.cumsum(np.concatenate([np.diff(p[3]) for p in parts]))) if parts else np.zeros(1, np.int64)
    del parts
    table, moves = np.zeros(1 << BITS, np.float32), np.zeros((2, 2))
    text = np.repeat(np.arange(len(sample)), np.diff(bounds))
    label = np.zeros(len(features), bool)
    rarity = -np.log(max(toxic.mean(), 0.01)) if len(toxic) else 0.0
    after = mix(np.append(np.zeros(1, np.uint64), features[:-1, 0])[: len(features)])
    of_toxic = toxic[text] if len(text) else np.zeros(0, bool)
    for column in features.T:
        forms, form = np.unique(column, return_inverse=True)
        places = [np.unique(column[own] + after[own], return_index=True)[1] for own in (of_toxic, ~of_toxic)]
        in_toxic, in_clean = (
            np.bincount(form[own][first], minlength=len(forms)) for own, first in zip((of_toxic, ~of_toxic), places, strict=True)
        )
        label |= ((in_toxic * rarity >= SURPRISE) & (in_clean <= 0.02 * in_toxic))[form]
    label &= of_toxic
    if not label.any():
        table[:] = -3.0
        return ToxicityModel(table, moves)
    index = _hashed(features)
    del features, after, form, places
    first, length = chains(bounds)
    wanted = np.maximum.reduceat(label, first) | (np.arange(len(first)) % OTHER_CHAINS == 0)
    taken = np.repeat(wanted, length)
    index, label, length = index[taken], label[taken], length[wanted]
    first = np.cumsum(length) - length
    # while training, only features that occur have a weight
    occurring, dense = np.unique(index, return_inverse=True)
    index, weights = dense.reshape(index.shape), np.zeros(len(occurring))
    starts = np.zeros(len(label), bool)
    starts[first] = True
    inner = np.flatnonzero(~starts[1:])
    seen = np.bincount(label[inner] * 2 + label[inner + 1], minlength=4).reshape(2, 2)
    gold = np.bincount(index.ravel(), np.repeat(label, index.shape[1]), len(weights))
    bias, scale, bias_scale, move_scale = -1.0, np.full(len(weights), 1e-6), 1e-6, np.full((2, 2), 1e-6)
    for _ in range(EPOCHS):
        chance, used = marginals(weights[index].sum(axis=1) + bias, first, length, moves)
        slope = gold - np.bincount(index.ravel(), np.repeat(chance, index.shape[1]), len(weights)) - 0.01 * weights
        scale += slope**2
        weights += slope / np.sqrt(scale)
        slope = label.sum() - chance.sum()
        bias_scale += slope**2
        bias += slope / np.sqrt(bias_scale)
        move_scale += (seen - used) ** 2
        moves += 0.3 * (seen - used) / np.sqrt(move_scale)
        moves -= moves[0, 0]
    table[occurring] = weights
    table += np.float32(bias / index.shape[1])
    return ToxicityModel(table, moves)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents (``TOXIC_SAMPLE`` and ``CLEAN_SAMPLE``).

    ``docs`` holds ``doc_id`` and ``text``, ``labels`` holds ``doc_id`` and ``toxic``; null
    ids, labels and texts are passed over. Without a toxic example every score is near 0.
    """
    known = labels.where("doc_id is not null")
    pick = lambda value, n: known.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = pick(1, TOXIC_SAMPLE).unionByName(pick(0, CLEAN_SAMPLE))
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect()
    rows = sorted(rows)
    return train([r.text for r in rows], np.array([r.toxic == 1 for r in rows], bool))


def _score(batches: Iterator[pa.RecordBatch], shared, mark: float) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for batch in batches:
        for first, end, data, offsets in texts(batch.column(1)):
            features, starts, ends, bounds = word_features(data, offsets)
            chance, _ = marginals(model.weights[_hashed(features)].sum(axis=1), *chains(bounds), model.moves)
            score = np.zeros(end - first)
            some = np.flatnonzero(np.diff(bounds))
            if len(some):
                score[some] = np.maximum.reduceat(chance, bounds[:-1][some])
            spans = [[] for _ in score]
            for i in np.flatnonzero(score >= mark):
                own = np.arange(bounds[i], bounds[i + 1])[chance[bounds[i] : bounds[i + 1]] >= mark]
                # positions in characters: continuation bytes of UTF-8 do not count
                place = np.cumsum((data[offsets[i] : offsets[i + 1]] & 0xC0) != 0x80)
                begin = place[starts[own] - offsets[i]] - 1
                spans[i] = [{"start": int(a), "end": int(b)} for a, b in zip(begin, place[ends[own] - 1 - offsets[i]], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, end - first),
                    pa.array(score),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                ["row", "score", "spans"],
            )


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", mark: float = 0.7) -> DataFrame:
    """``row`` (a struct of all input columns), ``score`` (0 to 1) and the character ``spans`` of words at ``mark`` or above.

    Null texts and texts without words score 0. Repeated rows get equal results.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text))
    spread = row_and(rows, "score double, spans array<struct<start: bigint, end: bigint>>")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(partial(_score, shared=shared, mark=mark), spread)
