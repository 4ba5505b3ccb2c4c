"""Exact removal of long repeated passages, by a depth-limited radix sort of suffixes.

A suffix matters only through its first ``threshold`` tokens (bytes or words), its
window: two equal windows are a repeated passage. Sorting all suffixes would move
every position of the corpus, so the passes go from coarse to fine and drop what
is already known to stand alone:

1. Neighbouring windows form a run while they share the same smallest hash among
   their ``depth``-token substrings. Equal windows share it wherever they stand, so
   it is the digit that a pass sorts by. A digit seen once ends its whole run, but for
   windows equal to another of the same run; the first pass finds those where it makes the runs.
2. Runs equal in their whole text are repeated as a whole: all their windows are.
3. Where one digit has runs with different texts, one run of each text goes to the
   next pass with a greater depth. At the full depth a digit is the window itself.

Every repeat is judged on the input, not on what is left after a removal. Hashes
have 64 bits. Null and empty texts have no windows and stay as they are; repeated
rows are repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.llm.stored import row_and, stored
from idresolve.llm.textarrays import BYTE_VALUES, LOWER, prefix_sums, run_hashes, texts, word_bounds

#: A row without a digit is settled: its windows are repeated inside their own run.
RUN_SCHEMA = "digit long, whole long, doc long, part long, start long, n long"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in each run of ``width`` neighbours."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[: len(values) - width + 1], from_left[width - 1 : len(values)])


def tokens(data: np.ndarray, offsets: np.ndarray, unit: str) -> tuple[np.ndarray, ...]:
    """Per token a 64-bit value and its byte range, and the text bounds among the tokens."""
    if unit == "byte":
        at = np.arange(len(data) + 1)
        return BYTE_VALUES[data], at[:-1], at[1:], offsets
    starts, ends, bounds = word_bounds(data, offsets)
    return run_hashes(prefix_sums(BYTE_VALUES[LOWER[data]]), starts, ends), starts, ends, bounds


def window_runs(
    values: np.ndarray, bounds: np.ndarray, threshold: int, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a digit: digit, hash of the run's text, text number, first window, windows."""
    n = len(values)
    if n < threshold:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    sums = prefix_sums(values)
    at = np.arange(n + 1)
    digits = sliding_min(run_hashes(sums, at[: n - depth + 1], at[depth:]), threshold - depth + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[: n - threshold + 1] == text[threshold - 1 :]
    first = inside.copy()
    first[1:] &= (digits[1:] != digits[:-1]) | ~inside[:-1] | (text[1 : len(inside)] != text[: len(inside) - 1])
    # a text that repeats itself may keep one digit for long: cut such runs to a fixed length,
    # at the full depth to single windows
    longest = threshold if depth < threshold else 1
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(inside & np.append(first[1:] | ~inside[1:], True)) + 1
    pieces = -(-(ends - starts) // longest)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    ends = np.minimum(np.repeat(ends, pieces), np.repeat(starts, pieces) + (piece + 1) * longest)
    starts = np.repeat(starts, pieces) + piece * longest
    whole = run_hashes(sums, starts, ends + threshold - 1)
    return digits[starts], whole, text[starts], starts - bounds[text[starts]], ends - starts


def repeats_inside(
    values: np.ndarray, threshold: int, depth: int, digits: np.ndarray, starts: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows equal to another window of the same run: number of the run, first window, windows."""
    sums = prefix_sums(values)
    at = np.arange(len(values) + 1)
    ordered = np.sort(run_hashes(sums, at[: max(len(values) - depth + 1, 0)], at[depth:]))
    # equal windows hold their digit at different places
    places = np.searchsorted(ordered, digits, "right") - np.searchsorted(ordered, digits, "left")
    some = np.flatnonzero((places > 1) & (n > 1))
    run = np.repeat(some, n[some])
    window = np.arange(len(run)) - np.repeat(np.cumsum(n[some]) - n[some], n[some]) + starts[run]
    hashes = run_hashes(sums, window, window + threshold)
    order = np.lexsort((hashes, run))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (run[order[1:]] == run[order[:-1]])
    equal = np.zeros(len(run), bool)
    equal[order[1:][same]] = equal[order[:-1][same]] = True
    run, window = run[equal], window[equal]
    first = np.flatnonzero(np.append(True, (np.diff(window) != 1) | (np.diff(run) != 0))[: len(run)])
    return run[first], window[first], np.diff(np.append(first, len(run)))


def _find_runs(
    batches: Iterator[pa.RecordBatch], threshold: int, depth: int, unit: str, inside: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, part = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for first, end, data, offsets in texts(batch.column(2)):
            values, _, _, bounds = tokens(data, offsets, unit)
            digit, whole, text, start, n = window_runs(values, bounds, threshold, depth)
            columns = [digit.view(np.int64), whole.view(np.int64), doc[first:end][text], part[first:end][text]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (*columns, part[first:end][text] + start, n)],
                ["digit", "whole", "doc", "part", "start", "n"],
            )
            if inside:
                run, window, n = repeats_inside(values, threshold, depth, digit, start + bounds[text], n)
                row = first + text[run]
                none = pa.nulls(len(run), pa.int64())
                settled = [pa.array(x) for x in (doc[row], part[row], part[row] + window - bounds[text[run]], n)]
                yield pa.RecordBatch.from_arrays([none, none, *settled], ["digit", "whole", "doc", "part", "start", "n"])


def _cut_out(batches: Iterator[pa.RecordBatch], threshold: int, unit: str) -> Iterator[pa.RecordBatch]:
    """The text under each wanted run, as a part of its own that starts at the run's first token."""
    for batch in batches:
        doc, part = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        wanted = batch.column(3).to_pylist()
        for first, end, data, offsets in texts(batch.column(2)):
            _, begins, ends, bounds = tokens(data, offsets, unit)
            docs, starts, cut = [], [], []
            for row in range(first, end):
                for run in wanted[row]:
                    at = bounds[row - first] + run["start"] - part[row]
                    docs.append(doc[row])
                    starts.append(run["start"])
                    cut.append(data[begins[at] : ends[at + run["n"] + threshold - 2]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(cut, pa.binary())],
                ["doc", "part", "text"],
            )


def _sort_pass(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that are repeated as a whole, and one run of each text for the next pass."""
    digits = (
        runs.groupBy("digit")
        .agg(F.count(F.lit(1)).alias("times"), (F.min("whole") != F.max("whole")).alias("mixed"))
        .where("times > 1")
        .select("digit", "mixed")
    )
    again = stored(runs.join(digits, "digit"))
    mixed = again.where("mixed")
    each = stored(
        mixed.groupBy("digit", "whole").agg(
            F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "part", "start", "n")).alias("run")
        )
    )
    repeated = mixed.join(each.where("times > 1").select("digit", "whole"), ["digit", "whole"], "left_semi")
    whole = again.where("not mixed").unionByName(repeated).select("doc", "start", "n")
    return whole, each.select("run.*")


def repeated_windows(docs: DataFrame, threshold: int, unit: str = "byte") -> DataFrame:
    """``(doc, start, n)``: runs of ``n`` windows of ``threshold`` tokens that also start elsewhere.

    ``docs`` holds ``doc`` (a 64-bit key) and ``text``. Runs may overlap.
    """
    depths = sorted({max(1, threshold // 4), threshold - threshold // 12, threshold})
    parts = docs.select("doc", F.lit(0).cast("long").alias("part"), F.col("text").cast("binary").alias("text"))
    found = []
    for depth in depths:
        find = partial(_find_runs, threshold=threshold, depth=depth, unit=unit, inside=depth == depths[0])
        runs = stored(parts.mapInArrow(find, RUN_SCHEMA))
        whole, following = _sort_pass(runs.where("digit is not null"))
        found += [whole, runs.where("digit is null").select("doc", "start", "n")]
        if depth < threshold:
            wanted = following.groupBy("doc", "part").agg(F.collect_list(F.struct("start", "n")).alias("wanted"))
            cut = partial(_cut_out, threshold=threshold, unit=unit)
            parts = stored(parts.join(wanted, ["doc", "part"]).mapInArrow(cut, "doc long, part long, text binary"))
    return reduce(DataFrame.unionByName, found)


def _remove(batches: Iterator[pa.RecordBatch], threshold: int, unit: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, runs = batch.column(0), batch.column(2).to_pylist()
        null = batch.column(1).is_null().to_numpy(zero_copy_only=False)
        for first, end, data, offsets in texts(batch.column(1)):
            _, begins, ends, bounds = tokens(data, offsets, unit)
            kept, removed, spans = [], [], []
            for i in range(first, end):
                text, low = data[offsets[i - first] : offsets[i - first + 1]], bounds[i - first]
                if not runs[i]:
                    kept.append(text.tobytes()), removed.append(0), spans.append(0)
                    continue
                change = np.zeros(len(text) + 1, np.int32)
                start = np.array([x["start"] for x in runs[i]]) + low
                last = start + np.array([x["n"] for x in runs[i]]) + threshold - 2
                np.add.at(change, begins[start] - offsets[i - first], 1)
                np.add.at(change, ends[last] - offsets[i - first], -1)
                gone = np.cumsum(change[:-1]) > 0
                kept.append(text[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [row.slice(first, end - first), pa.array(kept, pa.binary(), mask=null[first:end]), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                ["row", "kept", "n_removed", "n_spans"],
            )


def remove_repeats(docs: DataFrame, threshold: int, unit: str = "byte", text: str = "text") -> DataFrame:
    """Take out of every text what a passage of ``threshold`` tokens covers that also starts elsewhere.

    Returns ``row`` (a struct of all input columns but the text), ``kept`` (the
    remaining bytes; null for a null text), ``n_removed`` (bytes) and ``n_spans``
    (maximal removed runs). All occurrences go, the first one included. With
    ``unit="word"`` tokens are words, compared with A-Z lower-cased, and a removed
    run also holds the white space between its words.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    keyed = docs.select(
        F.struct(*others).alias("row"), F.col(text).alias("text"), F.xxhash64(*others, F.col(text)).alias("doc")
    )
    windows = repeated_windows(keyed.select("doc", "text"), threshold, unit)
    runs = windows.groupBy("doc").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    schema = row_and(keyed, "kept binary, n_removed long, n_spans long")
    joined = keyed.join(runs, "doc", "left").select("row", "text", "runs")
    return joined.mapInArrow(partial(_remove, threshold=threshold, unit=unit), schema)
