"""Packing documents into as few training sequences as possible, with several limits for each sequence.

A sequence has room for so many tokens, so many documents and so much attention cost (the sum of the squared lengths
of its pieces). Pieces are placed from long to short, each into the open sequence that its vector of needs fits
best among those where it keeps every limit. Each task packs the documents that it reads, so texts and tokens are
not shuffled, and a lost task repeats its own sequences alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salonspark.llm.tokens import byte_level_ids, shipped_tokenizer

#: Tokens that are sorted and placed at once, sequences left open for the next ones, and pieces sent back at once.
SORTED_TOKENS, OPEN, BATCH_PIECES = 1 << 21, 512, 2_000

#: A piece of a document: its id, number, first token and token ids as 4-byte numbers.
Piece = tuple[object, int, int, bytes]


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold, and how much each of these counts in the choice of a sequence.

    Without limits of their own, documents and attention cost are bounded by the tokens alone. `rule` is "norm" (what
    is left afterwards is smallest) or "dot" (needs and room point most in the same direction).
    """

    tokens: int
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"

    @property
    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)

    @property
    def longest(self) -> int:
        """Tokens of the longest piece that an empty sequence can take."""
        return min(self.tokens, isqrt(int(self.room[2])))


class Sequences:
    """Open sequences and what each has left."""

    def __init__(self, limits: Limits):
        self.limits, self.room = limits, limits.room
        self.left = np.zeros((1024, 3), np.int64)
        self.pieces: list[list[Piece]] = []

    def best_for(self, needs: np.ndarray) -> int | None:
        """The open sequence that fits the needs best, the oldest of equals; None if all lack room."""
        after = self.left[: len(self.pieces)] - needs
        fitting = np.flatnonzero((after >= 0).all(axis=1))
        if not len(fitting):
            return None
        weights = np.array(self.limits.weights)
        if self.limits.rule == "norm":
            return int(fitting[((after[fitting] / self.room) ** 2 @ weights).argmin()])
        return int(fitting[((self.left[fitting] / self.room) @ (weights * needs / self.room)).argmax()])

    def place(self, piece: Piece) -> None:
        size = len(piece[3]) // 4
        needs = np.array([size, 1, size * size], np.int64)
        at = self.best_for(needs)
        if at is None:
            at = len(self.pieces)
            self.pieces.append([])
            if at == len(self.left):
                self.left = np.concatenate([self.left, np.zeros_like(self.left)])
            self.left[at] = self.room
        self.left[at] -= needs
        self.pieces[at].append(piece)

    def close(self, keep: int) -> Iterator[list[Piece]]:
        """Closes all sequences but the `keep` emptiest that still have room."""
        left = self.left[: len(self.pieces)].copy()
        order = np.argsort(-left[:, 0], kind="stable")
        going_on = [int(k) for k in order[:keep] if left[k].min() > 0]
        staying = set(going_on)
        yield from (pieces for k, pieces in enumerate(self.pieces) if k not in staying)
        self.left[: len(going_on)] = left[going_on]
        self.pieces = [self.pieces[k] for k in going_on]


def cut(doc: object, ids: bytes, longest: int) -> Iterator[Piece]:
    """The document as it is, or in pieces of the greatest length, of which the first may be shorter."""
    end = len(ids) // 4 % longest or min(longest, len(ids) // 4)
    start = number = 0
    while start < len(ids) // 4:
        yield doc, number, start, ids[4 * start : 4 * end]
        start, end, number = end, end + longest, number + 1


def packed(documents: Iterable[tuple[object, bytes]], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences that hold every token of the documents once."""
    sequences, waiting, tokens = Sequences(limits), [], 0

    def settle(keep: int) -> Iterator[list[Piece]]:
        for piece in sorted(waiting, key=lambda piece: -len(piece[3])):
            sequences.place(piece)
        waiting.clear()
        yield from sequences.close(keep)

    for doc, ids in documents:
        for piece in cut(doc, ids, limits.longest):
            if len(piece[3]) == 4 * limits.tokens:
                yield [piece]
                continue
            waiting.append(piece)
            tokens += len(piece[3]) // 4
        if tokens >= SORTED_TOKENS:
            yield from settle(OPEN)
            tokens = 0
    yield from settle(0)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, limits: Limits, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Sequences within the limits that hold every document, each ended by `end_id`; for byte-level tokenizers.

    One row per piece: `doc_id`, `piece` (from 0), `start` (the document's tokens before it), `length`, `ids`
    (little-endian unsigned 32-bit numbers), `sequence_id` and `offset` in the sequence. Only documents longer than a
    sequence can take are cut. A null or empty text is its end token alone; repeated rows are packed as often as they
    occur; other columns are left out.
    """
    definition = shipped_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    types = {"piece": T.IntegerType(), "ids": T.BinaryType()}
    names = ("piece", "start", "length", "ids", "sequence_id", "offset")
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), *(T.StructField(n, types.get(n, T.LongType())) for n in names)])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_level_ids(definition)
        documents = (
            (None if pd.isna(doc) else doc, encoder.of_text(content) + end)
            for batch in batches
            for doc, content in zip(batch["doc_id"].astype(object), batch["text"], strict=True)
        )
        rows = []
        for sequence, pieces in enumerate(packed(documents, limits), TaskContext.get().partitionId() << 33):
            offset = 0
            for doc, number, start, ids in pieces:
                rows.append((doc, number, start, len(ids) // 4, ids, sequence, offset))
                offset += len(ids) // 4
            if len(rows) >= BATCH_PIECES:
                yield pd.DataFrame(rows, columns=schema.names)
                rows = []
        yield pd.DataFrame(rows, columns=schema.names)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(run, schema)
