"""Tokens of every text under a SentencePiece vocabulary, without tokenising the texts.

No piece of such a vocabulary goes on over the start of a word or from a letter to
punctuation, so a text's tokens are those of its words, each with the spaces and
punctuation before it. Every distinct word is tokenised once,
and a document's count is the sum over its words. Words that make up much of the corpus
are looked up in the task that reads the text; the others are joined.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idresolve.llm.stored import row_and, stored

#: The mark that stands for a space inside pieces.
MARK = "▁"
#: ASCII and Latin-1 signs and digits, and general punctuation.
SIGNS = r"!-@\[-`{-~\u00a0-\u00bf\u2010-\u2027"
WORD = re.compile(f"[ {MARK}]*[{SIGNS}]*[^ {MARK}\n{SIGNS}]+|[ {MARK}]*[{SIGNS}]+|[ {MARK}]+|\n")

#: Length of all words together that every task knows.
KNOWN_LENGTH = 4_000_000


def _words(text: str | None) -> Counter[str]:
    """The words of a text, which starts as if after a space."""
    return Counter(WORD.findall(" " + text)) if text else Counter()


def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The vocabulary's tokeniser; one whose pieces would join words is refused."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i in range(pieces.get_piece_size()):
        special = pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i)
        if not special and not WORD.fullmatch(pieces.id_to_piece(i)):
            raise ValueError(f"the piece {pieces.id_to_piece(i)!r} joins words, so they can't be counted one by one")
    return pieces


def _all_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter[str] = Counter()
        for text in batch.column(0):
            seen.update(_words(text.as_py()))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "times"])


def _pieces(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = _processor(model)
    # a line feed keeps the tokeniser from adding its own space in front of the word
    alone = len(pieces.encode("\n"))
    for batch in batches:
        ids = pieces.encode(["\n" + word for word in batch.column(0).to_pylist()], num_threads=1)
        counts = pa.array([len(x) - alone for x in ids], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns, counts], ["word", "times", "pieces"])


def _per_text(batches: Iterator[pa.RecordBatch], known: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """The tokens of each text's known words, and the other words with how often they stand there."""
    for batch in batches:
        sums, others = [], []
        for text in batch.column(3):
            total, rest = 0, []
            for word, times in _words(text.as_py()).items():
                if word in known:
                    total += times * known[word]
                else:
                    rest.append((word, times))
            sums.append(total)
            others.append(rest)
        kind = pa.map_(pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(sums, pa.int64()), pa.array(others, kind)], ["row", "key", "n_bytes", "known", "others"]
        )


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", known_length: int = KNOWN_LENGTH) -> DataFrame:
    """Every row of ``docs`` with the length of its text: ``row``, ``n_bytes`` and ``n_tokens``.

    ``row`` is a struct of all input columns but the text. Counts are those of the library
    for the whole text without added special tokens; strings that look like special tokens
    are ordinary text. A null or empty text has none. ``known_length`` bounds what tasks
    keep in memory: a word is known to all if its share of all words is at least its
    length's share of that bound.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    _processor(model)
    body = F.col(f"`{text}`")
    seen = docs.select(body).mapInArrow(_all_words, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))
    words = stored(seen.mapInArrow(partial(_pieces, model=model), "word string, times long, pieces long"))
    total = words.agg(F.sum("times")).first()[0] or 0
    often = F.col("times").cast("double") * known_length >= F.length("word") * F.lit(float(total))
    known = {row.word: row.pieces for row in words.where(often).select("word", "pieces").collect()}

    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    length = F.coalesce(F.octet_length(body), F.lit(0)).cast("long")
    numbered = docs.select(F.struct(*others).alias("row"), F.monotonically_increasing_id().alias("key"), length, body)
    schema = row_and(numbered, "key long, n_bytes long, known long, others map<string,long>")
    # stored, so the numbers stay the same from here on
    texts = stored(numbered.mapInArrow(partial(_per_text, known=known), schema))
    rare = (
        texts.select("key", F.explode("others").alias("word", "n"))
        .join(words.select("word", "pieces"), "word")
        .groupBy("key")
        .agg(F.sum(F.col("n") * F.col("pieces")).alias("rare"))
    )
    n_tokens = F.col("known") + F.coalesce("rare", F.lit(0))
    return texts.join(rare, "key", "left").select("row", "n_bytes", n_tokens.alias("n_tokens"))
