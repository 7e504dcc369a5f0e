"""Removing passages that repeat earlier text, exactly and across all documents.

A position repeats if the ``width`` bytes from it also start earlier.  Instead
of comparing every position with every other, each window of ``width`` bytes is
represented by its anchor, the least-hashed 32-byte string in it.  Equal
windows have equal anchors at the same place, so it is enough to compare text
around equal anchors:

1. Windows in a row that share an anchor form a segment.  Segments are dealt
   out by anchor; those equal to an earlier one are repeats as a whole.
2. Where an anchor stands in different segments, as at the ends of a repeated
   passage, their windows are compared one by one.  The segments' text is dealt
   out by anchor; from an anchor with very many segments, single windows are
   dealt out by hash instead.

Positions travel packed as arrays, dealt into as many parts as the size of the
input asks for.  Tasks drop what repeats within their own text first, so a
passage that very many documents share reaches a part once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrstar.session import scratch_dir

WIDTH = 100
GRAM = 32
CHUNK = 100_000  # window starts hashed together; positions in a chunk fit 17 bits
BLOCK_BYTES = 8_000_000  # text whose segments are compared before they are sent
PART_BYTES = 16_000_000  # text for each part that segments or documents are dealt to
NO_ID = np.iinfo(np.int64).min  # stands for NULL ids, which come first

WIDE = 1000  # different segments at one anchor from which their windows are dealt out singly

SEGMENTS = {"anchor": np.uint32, "hash": np.uint64, "check": np.uint32, "doc": np.int64, "start": np.int32, "count": np.uint8}
SPANS = {"anchor": np.uint32, "doc": np.int64, "start": np.int32, "count": np.int32}
WINDOWS = {"hash": np.uint64, "check": np.uint32, "doc": np.int64, "start": np.int32}
OPEN = {"text": np.uint8, "doc": np.int64, "start": np.int32, "count": np.int32}
REPEATED, CLOSE_LOOK, SINGLY = 0, 1, 2  # kinds of spans


def _schema(columns: dict) -> str:
    return "part int, kind int, " + ", ".join(f"`{name}` binary" for name in columns)


def _deal(parts: np.ndarray, columns: dict[str, np.ndarray], kinds: dict, kind: int = 0) -> pa.RecordBatch:
    """One row for each part that occurs, with its share of every column as bytes."""
    order = np.argsort(parts, kind="stable")
    numbers, starts = np.unique(parts[order], return_index=True)
    ends = [*starts[1:], len(parts)]
    packed = []
    for name, dtype in kinds.items():
        values = columns[name][order].astype(dtype, copy=False)
        packed.append(pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()))
    marks = [pa.array(numbers, pa.int32()), pa.array([kind] * len(numbers), pa.int32())]
    return pa.RecordBatch.from_arrays([*marks, *packed], ["part", "kind", *kinds])


def _unpack(table: pa.Table, kinds: dict) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in kinds.items()}


def _mix(x: np.ndarray, y: np.ndarray, salt: int) -> np.ndarray:
    z = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + y * np.uint64(2 * salt + 1)
    return z ^ (z >> np.uint64(32))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 32 bytes from each position."""
    hashes, size = data.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while size < GRAM:
        hashes = _mix(hashes[:-size], hashes[size:], size + 77)
        size *= 2
    return hashes


def _pair_hashes(grams: np.ndarray) -> np.ndarray:
    """A hash of the 64 bytes from each position."""
    return _mix(grams[:-GRAM], grams[GRAM:], 109)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def text_segments(data: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """The segments of a text: runs of windows with one anchor, and hashes of all their bytes."""
    for chunk in range(0, len(data) - WIDTH + 1, CHUNK):
        grams = _gram_hashes(data[chunk : chunk + CHUNK + WIDTH - 1])
        low = np.uint64(0x1FFFF)
        places = np.arange(len(grams), dtype=np.uint64)
        anchors = (_least((grams & ~low) | places, WIDTH - GRAM + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        last = np.append(first[1:], len(anchors)) - 1
        pairs = _pair_hashes(grams)
        end = last + WIDTH - 2 * GRAM
        hashes = _mix(_mix(pairs[first], pairs[(first + end) // 2], 5), pairs[end], 9) + (last - first).astype(np.uint64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(grams)])
        yield {
            "anchor": (grams[anchors[first]] >> np.uint64(32)).astype(np.uint32),
            "hash": hashes | np.uint64(1),  # 0 marks what repeats within a block
            "check": _check(sums[last + WIDTH - GRAM + 1] - sums[first]),
            "start": first + chunk,
            "count": last - first + 1,
        }


def _check(sums: np.ndarray) -> np.ndarray:
    """A second hash, from the sum of all 32-byte hashes within a string."""
    return ((sums * np.uint64(0x94D049BB133111EB)) >> np.uint64(32)).astype(np.uint32)


def segment_windows(text: np.ndarray, docs: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Hashes and places of every window of segments whose bytes follow each other in ``text``."""
    grams = _gram_hashes(text)
    pairs = _pair_hashes(grams)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(grams)])
    offsets = np.cumsum(counts + WIDTH - 1) - (counts + WIDTH - 1)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(offsets, counts) + within
    return {
        "hash": _mix(pairs[at], pairs[at + WIDTH - 2 * GRAM], 31) | np.uint64(1),
        "check": _check(sums[at + WIDTH - GRAM + 1] - sums[at]),
        "doc": np.repeat(docs, counts),
        "start": np.repeat(starts, counts) + within,
    }


def _repeats(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of hash and place: the order, and which of them repeat an earlier one.

    A row at the same place as the first, from a document that is there twice, is no repeat.
    """
    order = np.lexsort((rows["start"], rows["doc"], rows["check"], rows["hash"]))
    hashes, checks, docs, starts = (rows[c][order] for c in ("hash", "check", "doc", "start"))
    fresh = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])])
    first = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    return order, (docs != docs[first]) | (starts != starts[first])


def _join(found: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {name: np.concatenate([f[name] for f in found]) for name in found[0]}


def _ids(column: pa.Array | pa.ChunkedArray) -> list[int]:
    return column.fill_null(int(NO_ID)).to_pylist()


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), np.uint8)


def _next_prime(number: int) -> int:
    while any(number % d == 0 for d in range(2, int(number**0.5) + 1)):
        number += 1
    return number


def _send_segments(parts: int):
    """Segments dealt by anchor; those that repeat within a block have hash 0."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def block() -> pa.RecordBatch:
            rows = _join(found)
            order, repeats = _repeats(rows)
            rows = {name: values[order] for name, values in rows.items()}
            rows["hash"] = np.where(repeats, np.uint64(0), rows["hash"])
            return _deal(np.where(repeats, rows["doc"], rows["anchor"]) % parts, rows, SEGMENTS)

        for batch in batches:
            for doc, text in zip(_ids(batch.column(0)), batch.column(1)):
                data = _bytes(text)
                for rows in text_segments(data):
                    found.append(rows | {"doc": np.full(len(rows["start"]), doc)})
                size += len(data)
                if size >= BLOCK_BYTES and found:
                    yield block()
                    found, size = [], 0
        if found:
            yield block()

    return send


def _judge_segments(parts: int):
    """Of one part's segments: which repeat as a whole, and which need a closer look."""

    def judge(table: pa.Table) -> pa.Table:
        rows = _unpack(table, SEGMENTS)
        rows["count"] = rows["count"].astype(np.int32)
        known = rows["hash"] == 0
        repeated = [{name: rows[name][known] for name in SPANS}]
        rows = {name: values[~known] for name, values in rows.items()}
        order, repeats = _repeats(rows)
        rows = {name: rows[name][order] for name in SPANS}
        repeated = _join([*repeated, {name: values[repeats] for name, values in rows.items()}])
        repeated["count"] += WIDTH - 1
        rows = {name: values[~repeats] for name, values in rows.items()}
        _, which, times = np.unique(rows["anchor"], return_inverse=True, return_counts=True)
        times = times[which]
        close, singly = (times > 1) & (times < WIDE), times >= WIDE
        found = {REPEATED: repeated}
        found |= {k: {n: v[rule] for n, v in rows.items()} for k, rule in ((CLOSE_LOOK, close), (SINGLY, singly))}
        return _table([_deal(f["doc"] % parts, f, SPANS, kind) for kind, f in found.items()])

    return judge


def _table(batches: list[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(batches, batches[0].schema)


def _by_doc(spans: dict[str, np.ndarray]) -> dict[int, dict[str, np.ndarray]]:
    """The spans of each document, by their start."""
    order = np.lexsort((spans["start"], spans["doc"]))
    spans = {name: values[order] for name, values in spans.items()}
    docs, firsts = np.unique(spans["doc"], return_index=True)
    ends = [*firsts[1:], len(order)]
    return {doc: {n: v[a:b] for n, v in spans.items()} for doc, a, b in zip(docs.tolist(), firsts, ends)}


def _send_windows(parts: int):
    """Segments that need a closer look: their text by anchor, or their windows by hash."""

    def send(docs: pa.Table, spans: pa.Table) -> pa.Table:
        out = []
        for kind in (CLOSE_LOOK, SINGLY):
            wanted = _by_doc(_unpack(spans.filter(pc.equal(spans["kind"], kind)), SPANS))
            texts, found = [], []
            for doc, text in zip(_ids(docs["id"]), docs["text"]) if wanted else ():
                if doc in wanted:
                    data, own = _bytes(text).tobytes(), wanted[doc]
                    texts += [data[a : a + n + WIDTH - 1] for a, n in zip(own["start"].tolist(), own["count"].tolist())]
                    found.append(own)
            if not found:
                continue
            rows = _join(found)
            if kind == CLOSE_LOOK:
                out += _texts(texts, rows, parts)
            else:
                text = np.frombuffer(b"".join(texts), np.uint8)
                rows = segment_windows(text, rows["doc"], rows["start"], rows["count"])
                order, repeats = _repeats(rows)
                rows = {name: values[order] for name, values in rows.items()}
                rows["hash"] = np.where(repeats, np.uint64(0), rows["hash"])
                home = np.where(repeats, rows["doc"], (rows["hash"] >> np.uint64(8)).astype(np.int64)) % parts
                windows = pa.Table.from_batches([_deal(home, rows, WINDOWS, SINGLY)])
                none = pa.array([b""] * len(windows), pa.binary())
                out.append(windows.append_column("text", none).append_column("count", none).select(LOOK_COLUMNS))
        return pa.concat_tables(out) if out else pa.schema(
            [(c, pa.int32() if c in ("part", "kind") else pa.binary()) for c in LOOK_COLUMNS]
        ).empty_table()

    return send


LOOK_COLUMNS = ["part", "kind", "hash", "check", "text", "doc", "start", "count"]


def _texts(texts: list[bytes], rows: dict[str, np.ndarray], parts: int) -> list[pa.Table]:
    """Segments with their text, dealt by anchor."""
    home = rows["anchor"].astype(np.int64) % parts
    spans = pa.Table.from_batches([_deal(home, rows, SPANS, CLOSE_LOOK)])
    order = np.argsort(home, kind="stable")
    cuts = np.append(np.unique(home[order], return_index=True)[1], len(order))
    joined = [b"".join(texts[i] for i in order[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    none = pa.array([b""] * len(spans), pa.binary())
    spans = spans.append_column("text", pa.array(joined, pa.binary())).append_column("hash", none).append_column("check", none)
    return [spans.select(LOOK_COLUMNS)]


def _judge_windows(parts: int):
    """Of one part's windows, those that repeat an earlier one."""

    def judge(table: pa.Table) -> pa.Table:
        singly = _unpack(table.filter(pc.equal(table["kind"], SINGLY)), WINDOWS)
        known = singly["hash"] == 0
        again = [{name: singly[name][known] for name in ("doc", "start")}]
        found = [{name: values[~known] for name, values in singly.items()}]
        for row in table.filter(pc.equal(table["kind"], CLOSE_LOOK)).to_batches(max_chunksize=1):
            found.append(segment_windows(*_unpack(pa.Table.from_batches([row]), OPEN).values()))
        rows = _join(found)
        order, repeats = _repeats(rows)
        again = _join([*again, {name: rows[name][order[repeats]] for name in ("doc", "start")}])
        spans = again | {"anchor": np.zeros(len(again["doc"])), "count": np.full(len(again["doc"]), WIDTH)}
        return _table([_deal(spans["doc"] % parts, spans, SPANS, REPEATED)])

    return judge


def _runs(starts: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where each unbroken run of spans, sorted by start, begins and ends."""
    ends = np.maximum.accumulate(starts.astype(np.int64) + counts)
    breaks = np.flatnonzero(starts[1:] > ends[:-1])
    yield from zip(starts[np.concatenate([[0], breaks + 1])].tolist(), ends[np.append(breaks, -1)].tolist())


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's text without the bytes of 100-byte strings that also start earlier.

    Earlier means in a document with a smaller id, or before in the same
    document.  Overlapping strings count, and all strings are judged on the
    input, not on what is left.  Ids must be integers.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken runs of
    removed bytes) and ``kept_text``, the remaining UTF-8 bytes.  NULL texts
    count as empty, and texts under 100 bytes stay whole.  Of rows that repeat
    an id, equal text at the same place does not count as earlier.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = _next_prime(size // PART_BYTES + 2)
    home = F.pmod(F.coalesce("id", F.lit(int(NO_ID))), F.lit(parts)).cast("int").alias("part")
    at_home = texts.select(home, "id", "text").groupBy("part")

    segments_path, windows_path = scratch_dir(spark, "repeated-segments"), scratch_dir(spark, "repeated-windows")
    (
        texts.mapInArrow(_send_segments(parts), _schema(SEGMENTS))
        .groupBy("part").applyInArrow(_judge_segments(parts), _schema(SPANS))
        .write.parquet(segments_path)
    )
    judged = spark.read.parquet(segments_path)
    (
        at_home.cogroup(judged.where(F.col("kind") != REPEATED).groupBy("part"))
        .applyInArrow(_send_windows(parts), _schema(dict.fromkeys(LOOK_COLUMNS[2:])))
        .groupBy("part").applyInArrow(_judge_windows(parts), _schema(SPANS))
        .write.parquet(windows_path)
    )
    repeats = judged.where(F.col("kind") == REPEATED).union(spark.read.parquet(windows_path))

    def cut(docs: pa.Table, spans: pa.Table) -> pa.Table:
        remove, rows = _by_doc(_unpack(spans, SPANS)), []
        for doc, text in zip(_ids(docs["id"]), docs["text"]):
            data = _bytes(text).tobytes()
            own = remove.get(doc)
            runs = [(a, min(b, len(data))) for a, b in _runs(own["start"], own["count"]) if a < len(data)] if own else []
            kept = b"".join(data[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(data)]))
            rows.append((len(data), len(data) - len(kept), len(runs), kept))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        return pa.table([docs["id"], *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_text"])

    return (
        at_home.cogroup(repeats.groupBy("part"))
        .applyInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept_text binary")
        .withColumnRenamed("id", id_col)
    )
