"""Packing of tokenised documents into training sequences of a fixed length.

Every task packs its documents as they stream by and keeps a fixed number of
open windows. Full windows' worth of a long document goes out at once; its
remainder goes to the open window that it fills best. When none has room, the
fullest window is emitted. The windows still open at the end of the tasks meet
in a second, small step, where they are joined and cut into full sequences.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelens.llm.tokens import Encoder, Vocabulary
from latelens.llm.words import by_bytes
from latelens.session import materialize

#: Tasks whose open windows are merged together.
MERGED_TASKS = 64

#: Sequence numbers below this belong to one task or one merge.
_PER_TASK = 1 << 36

_PIECE = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids binary")
_ARROW = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
          ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
          ("ids", pa.binary())]


class _Windows:
    """Open windows ordered by free room; each holds pieces (key, start, ids, document length)."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free: list[tuple[int, int]] = []
        self.held: dict[int, list] = {}
        self.made = 0

    def place(self, piece: tuple) -> list | None:
        """Put the piece where it leaves the least room; return a window that is done, if any."""
        need, done = len(piece[2]), None
        at = bisect_left(self.free, (need, -1))
        if at < len(self.free):
            room, window = self.free.pop(at)
        else:
            if len(self.free) >= self.most:
                done = self.held.pop(self.free.pop(0)[1])
            room, window, self.made = self.size, self.made, self.made + 1
            self.held[window] = []
        self.held[window].append(piece)
        if room > need:
            insort(self.free, (room - need, window))
            return done
        return self.held.pop(window)


def _rows(key, start: int, ids: np.ndarray, total: int, sequence: int, offset: int,
          keep: bool) -> tuple:
    raw = ids.astype("<u4").tobytes()
    return (key, start, len(ids), zlib.crc32(raw), total, sequence, offset, raw if keep else None)


def pack(docs: DataFrame, vocabulary: Vocabulary, size: int = 1024, end_id: int = 0,
         open_windows: int = 64, with_ids: bool = True, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row per piece of a document, placed in a sequence of at most ``size`` tokens.

    A document is its tokens and ``end_id``; null and empty texts are just
    ``end_id``. Columns: the key, ``start`` (tokens of the document before the
    piece), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and, if asked for, the ``ids`` as little-endian
    32-bit numbers. Every token is in exactly one piece and a sequence has no
    gaps. Repeated rows are packed as often as they occur.
    """
    kind = docs.schema[key].dataType
    columns = [("key", pa.from_numpy_dtype("int64") if isinstance(kind, T.LongType)
                else pa.string()), *_ARROW, ("merge", pa.int32())]
    source = F.col(key) if isinstance(kind, T.LongType) else F.col(key).cast("string")
    schema = f"key {'bigint' if isinstance(kind, T.LongType) else 'string'}, {_PIECE}"

    def batch_of(rows: list[tuple], fields=tuple(columns)) -> pa.RecordBatch:
        values = list(zip(*rows)) or [()] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, (_, t) in zip(values, fields)],
                                          names=[name for name, _ in fields])

    def stream(batches):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        encoder, windows = Encoder(vocabulary, with_ids=True), _Windows(size, open_windows)
        sequence, rows = task * _PER_TASK, []

        def emit(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for name, start, ids, total in pieces:
                rows.append((*_rows(name, start, ids, total, sequence, offset, with_ids), None))
                offset += len(ids)
            sequence += 1

        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for part in by_bytes(batch.column(1)):
                ids, first = encoder.tokenize(part)
                for i in range(len(part)):
                    own = np.append(ids[first[i]:first[i + 1]], np.int32(end_id))
                    whole = len(own) // size * size
                    for start in range(0, whole, size):
                        emit([(names[at], start, own[start:start + size], len(own))])
                    if whole < len(own):
                        done = windows.place((names[at], whole, own[whole:], len(own)))
                        if done:
                            emit(done)
                    at += 1
                if rows:
                    yield batch_of(rows)
                    rows = []
        for pieces in windows.held.values():
            for name, start, ids, total in pieces:
                rows.append((*_rows(name, start, ids, total, 0, 0, True), task // MERGED_TASKS))
        yield batch_of(rows)

    def merge(group: tuple, table: pa.Table) -> pa.Table:
        """Join what is left of some tasks and cut it into full sequences."""
        rows, at = [], 0
        base = -(group[0].as_py() + 1) * _PER_TASK
        for name, start, _, _, total, _, _, raw, _ in zip(*(c.to_pylist() for c in table.columns)):
            ids = np.frombuffer(raw, "<u4")
            while len(ids):
                take = min(len(ids), size - at % size)
                rows.append(_rows(name, start, ids[:take], total, base + at // size, at % size,
                                  with_ids))
                ids, start, at = ids[take:], start + take, at + take
        return pa.Table.from_batches([batch_of(rows, tuple(columns[:-1]))])

    placed = materialize(
        docs.select(source.alias("key"), F.col(text).cast("string").alias("text"))
        .mapInArrow(stream, f"{schema}, merge int"), "packing")
    merged = (placed.where(F.col("merge").isNotNull()).groupBy("merge")
              .applyInArrow(merge, schema))
    packed = placed.where(F.col("merge").isNull()).drop("merge").unionByName(merged)
    chosen = [c for c in packed.columns if with_ids or c != "ids"]
    return packed.select(*chosen).withColumn("key", F.col("key").cast(kind)).withColumnRenamed(
        "key", key)
