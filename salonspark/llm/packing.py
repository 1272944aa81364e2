"""Packing tokenized documents into training windows by the sum-of-squares rule.

Each task packs the documents it reads, so nothing is shuffled and a lost task repeats its own windows.
A document goes to the open window whose new fill level keeps the sum of squared counts of equally full
windows smallest. That keeps windows of many different levels at hand, so later documents fill them up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salonspark.llm.tokens import shipped_tokenizer, word_ids

#: Windows a task holds open; beyond it the emptiest is cut up to fill the fullest.
MAX_OPEN = 256

#: Pieces sent back to Spark at once.
BATCH_PIECES = 2_000

#: A piece of a document: its id, first token, ids as 4-byte numbers, and the document's number of tokens.
Piece = tuple[object, int, bytes, int]


class Packer:
    """Open windows by fill level; `place` and `finish` yield windows that are closed."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.at: dict[int, list[list[Piece]]] = defaultdict(list)

    def _put(self, pieces: list[Piece], level: int) -> None:
        self.at[level].append(pieces)
        self.counts[level] += 1

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        return self.at[level].pop()

    def level_for(self, size: int) -> int:
        """The level whose window should take `size` more tokens; 0 stands for a new window."""
        levels = np.flatnonzero(self.counts[: self.window - size + 1])
        if not len(levels):
            return 0
        after = levels + size
        # Moving a window from level h to h + size changes the sum of squares by 2 (N[h + size] - N[h]) + 2;
        # a full window leaves the sum.
        change = np.where(after == self.window, 1, 2 * self.counts[after] + 2) - 2 * self.counts[levels]
        best = int(change.argmin())
        return int(levels[best]) if change[best] <= 2 * self.counts[size] + 1 else 0

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        doc, start, ids, total = piece
        while len(ids) >= 4 * self.window:
            yield [(doc, start, ids[: 4 * self.window], total)]
            start, ids = start + self.window, ids[4 * self.window :]
        if ids:
            size = len(ids) // 4
            level = self.level_for(size)
            pieces = [*(self._take(level) if level else []), (doc, start, ids, total)]
            if level + size == self.window:
                yield pieces
            else:
                self._put(pieces, level + size)
                if self.counts.sum() > MAX_OPEN:
                    yield from self.cut_emptiest()

    def cut_emptiest(self) -> Iterator[list[Piece]]:
        """Cuts the documents of the emptiest window to fill up the fullest ones."""
        for doc, start, ids, total in self._take(int(np.flatnonzero(self.counts)[0])):
            while ids:
                levels = np.flatnonzero(self.counts)
                level = int(levels[-1]) if len(levels) else 0
                room = 4 * (self.window - level)
                pieces = [*(self._take(level) if level else []), (doc, start, ids[:room], total)]
                if len(ids) >= room:
                    yield pieces
                else:
                    self._put(pieces, level + len(ids) // 4)
                start, ids = start + room // 4, ids[room:]

    def finish(self) -> Iterator[list[Piece]]:
        """Closes all windows. What fills no window ends in sequences whose lengths are powers of two."""
        while self.counts.sum() > 1:
            yield from self.cut_emptiest()
        for level in map(int, np.flatnonzero(self.counts)):
            pieces, left = self._take(level), level
            while left:
                room, taken = 4 * (1 << (left.bit_length() - 1)), []
                left -= room // 4
                while room:
                    doc, start, ids, total = pieces.pop(0)
                    taken.append((doc, start, ids[:room], total))
                    if len(ids) > room:
                        pieces.insert(0, (doc, start + room // 4, ids[room:], total))
                    room -= len(taken[-1][2])
                yield taken


def packed(pieces: Iterable[Piece], window: int) -> Iterator[list[Piece]]:
    """Windows of at most `window` tokens that hold every token of the given documents once."""
    packer = Packer(window)
    for piece in pieces:
        yield from packer.place(piece)
    yield from packer.finish()


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Sequences of at most `window` tokens holding every document, each ended by `end_id`.

    One row per piece: `doc_id`, `start` (the document's tokens before it), `length`, `ids` (little-endian
    unsigned 32-bit numbers), `doc_tokens`, `sequence_id` and `offset` in the sequence. Documents longer than a
    window are cut; others only to fill windows that would stay open. In each task, the last tokens form
    sequences of power-of-two lengths, which need no padding. A null or empty text is its end token alone;
    repeated rows are packed as often as they occur; other columns are left out.
    """
    definition = shipped_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[doc_id].dataType
    schema = T.StructType([T.StructField("doc_id", kind), *(T.StructField(n, T.BinaryType() if n == "ids" else T.LongType()) for n in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset"))])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(definition)

        def documents() -> Iterator[Piece]:
            for batch in batches:
                for doc, content in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                    ids = words.of_text(content) + end
                    yield None if pd.isna(doc) else doc, 0, ids, len(ids) // 4

        rows, first = [], TaskContext.get().partitionId() << 33
        for sequence, pieces in enumerate(packed(documents(), window), first):
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids) // 4, ids, total, sequence, offset))
                offset += len(ids) // 4
            if len(rows) >= BATCH_PIECES:
                yield pd.DataFrame(rows, columns=schema.names)
                rows = []
        yield pd.DataFrame(rows, columns=schema.names)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(run, schema)
