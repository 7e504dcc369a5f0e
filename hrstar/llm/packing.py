"""Packing documents into training sequences of a fixed window."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hrstar.llm.encoders import load_encoder

BIN = 32  # lengths are planned in steps of this many tokens
BLOCK_TOKENS = 4_000_000  # tokens planned together; bounds a task's memory

PIECE_SCHEMA = (
    "start long, length long, token_bytes binary, doc_tokens long, sequence_id long, offset long, row_id long"
)


@lru_cache(maxsize=2)
def window_patterns(slots: int) -> np.ndarray:
    """Every way to fill ``slots`` with at most three lengths, as counts by length."""
    found = [(slots,)]
    found += [(a, slots - a) for a in range(1, slots // 2 + 1)]
    found += [
        (a, b, slots - a - b)
        for a in range(1, slots // 3 + 1)
        for b in range(a, (slots - a) // 2 + 1)
    ]
    table = np.zeros((slots + 1, len(found)))
    for column, lengths in enumerate(found):
        for length in lengths:
            table[length, column] += 1
    return table


def solve_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern (active set method)."""
    gram, goal = patterns.T @ patterns, patterns.T @ histogram
    x, used = np.zeros(len(goal)), np.zeros(len(goal), bool)
    ridge = 1e-9 * np.eye(len(goal))
    for _ in range(3 * len(histogram)):
        slope = goal - gram @ x
        slope[used] = -np.inf
        if slope.max() <= 1e-6 * max(1.0, histogram.max()):
            break
        used[slope.argmax()] = True
        while True:
            active = np.flatnonzero(used)
            best = np.linalg.solve(gram[np.ix_(active, active)] + ridge[: len(active), : len(active)], goal[active])
            if best.min() > 0:
                x[:] = 0
                x[active] = best
                break
            down = best <= 0
            now = x[active]
            step = np.min(now[down] / np.maximum(now[down] - best[down], 1e-12))
            x[active] = now + step * (best - now)
            used[active[x[active] <= 1e-9]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def plan_sequences(lengths: np.ndarray, window: int) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Fill whole windows with rests of documents, each shorter than the window.

    Returns the full sequences and what is left over, less than a window, as
    lists of (rest, first token, tokens).  The histogram of lengths decides
    how often each pattern is used; rests that rounding leaves over fill the
    small gaps, cut where a sequence ends.
    """
    slots = window // BIN
    stock = [[] for _ in range(slots + 1)]
    for rest in np.argsort(lengths, kind="stable"):
        stock[-(-int(lengths[rest]) // BIN)].append(int(rest))
    histogram = np.array([len(s) for s in stock], float)
    table = window_patterns(slots)
    fits = ((table > 0) <= (histogram > 0)[:, None]).all(axis=0)
    sequences = []
    if fits.any():
        table = table[:, fits]
        counts = solve_counts(table, histogram)
        for column in np.argsort(-counts, kind="stable"):
            if counts[column] <= 0:
                break
            parts = np.repeat(np.arange(slots + 1), table[:, column].astype(int))
            for _ in range(int(np.floor(counts[column] + 0.5))):
                if any(len(stock[p]) < table[p, column] for p in parts):
                    break
                sequences.append([(r, 0, int(lengths[r])) for r in (stock[p].pop() for p in parts)])

    loose = deque((r, 0, int(lengths[r])) for s in reversed(stock) for r in s)
    full = []
    while sequences or loose:
        pieces = sequences.pop() if sequences else []
        room = window - sum(p[2] for p in pieces)
        while room:
            if not loose:
                if not sequences:
                    return full, pieces
                loose.extend(sequences.pop())
            rest, first, length = loose.popleft()
            cut = min(room, length)
            pieces.append((rest, first, cut))
            room -= cut
            if cut < length:
                loose.appendleft((rest, first + cut, length - cut))
        full.append(pieces)
    return full, []


class _Packer:
    """Packs the documents of one task block by block."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence, self.row = window, first_sequence, first_sequence
        self.docs: list[tuple] = []
        self.tokens = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Take in a whole document; each gets a number, since ids may repeat."""
        self._keep((doc_id, self.row), 0, ids, len(ids))
        self.row += 1

    def _keep(self, doc: tuple, start: int, ids: np.ndarray, total: int) -> None:
        self.docs.append((doc, start, ids, total))
        self.tokens += len(ids)

    def flush(self, last: bool) -> Iterator[tuple]:
        """The pieces of all full sequences; what is left over waits unless this is the last block."""
        docs, self.docs, self.tokens = self.docs, [], 0
        rests = []
        for doc, start, ids, total in docs:
            whole = len(ids) - len(ids) % self.window
            for at in range(0, whole, self.window):
                yield self._piece(doc, start + at, ids[at : at + self.window], total, 0)
                self.sequence += 1
            if whole < len(ids):
                rests.append((doc, start + whole, ids[whole:], total))
        full, over = plan_sequences(np.array([len(r[2]) for r in rests], np.int64), self.window)
        for pieces in full:
            yield from self._sequence(rests, pieces)
        if not last:
            for rest, first, length in over:
                doc, start, ids, total = rests[rest]
                self._keep(doc, start + first, ids[first : first + length], total)
            return
        over, size = deque(over), self.window
        while over:  # sequences of 1024, 512, ... tokens need no padding
            size //= 2
            if sum(p[2] for p in over) < size:
                continue
            pieces, room = [], size
            while room:
                rest, first, length = over.popleft()
                cut = min(room, length)
                pieces.append((rest, first, cut))
                room -= cut
                if cut < length:
                    over.appendleft((rest, first + cut, length - cut))
            yield from self._sequence(rests, pieces)

    def _sequence(self, rests: list[tuple], pieces: list[tuple[int, int, int]]) -> Iterator[tuple]:
        offset = 0
        for rest, first, length in pieces:
            doc, start, ids, total = rests[rest]
            yield self._piece(doc, start + first, ids[first : first + length], total, offset)
            offset += length
        self.sequence += 1

    def _piece(self, doc: tuple, start: int, ids: np.ndarray, total: int, offset: int) -> tuple:
        doc_id, row = doc
        return doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.sequence, offset, row


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_token: int,
    window: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut and pack whole documents into sequences of ``window`` tokens.

    One row per piece: the document's id, ``start`` and ``length`` within its
    tokens, the ids as little-endian 32-bit ``token_bytes``, ``doc_tokens``,
    and the piece's ``sequence_id`` and ``offset``.  Every document ends with
    ``end_token``, so an empty or NULL text is that one token.  Repeated rows
    are packed as often as they occur; ``row_id`` tells their pieces apart.

    Each task packs what it reads, in blocks of bounded size, so documents are
    neither shuffled nor gathered.  Windows that a document fills by itself
    are sequences of their own.  For the rests, the shallow combinations of
    lengths that fill a window are enumerated, non-negative least squares
    finds how often to use each, and greedy filling places what rounding
    leaves.  All sequences are full but the last few of a task, whose lengths
    are powers of two; ``window`` must be one as well.
    """
    id_field = docs.select(id_col).schema[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_path)
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        names = [id_col, "start", "length", "token_bytes", "doc_tokens", "sequence_id", "offset", "row_id"]
        kind = None

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            pieces = list(packer.flush(last))
            for at in range(0, len(pieces), 2000):
                columns = list(zip(*pieces[at : at + 2000]))
                kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_token))
                packer.add(doc_id, ids)
                if packer.tokens >= BLOCK_TOKENS:
                    yield from rows(last=False)
        if kind is not None:
            yield from rows(last=True)

    return docs.select(id_col, text_col).mapInArrow(
        pack, f"`{id_col}` {id_field.dataType.simpleString()}, {PIECE_SCHEMA}"
    )
