"""Packing tokenised documents so that every sequence holds the sources in target proportions.

Each source is a queue of tokens, served by deficit round-robin: for every
sequence a queue earns its share of the room, and what it earned but was not given
is carried to the next one, so that small sources appear in pieces worth
reading and long-run proportions are kept to the token.

The schedule is cut into shifts of a fixed number of sequences.  How much every
queue has been served when a shift begins follows from the queue sizes alone,
so each task works out the shifts that its documents fall into, without any
table of places and without waiting for other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.word_ids import WordIds
from starmart.llm.words import slices, text_buffer
from starmart.operators.joins import broadcast_if_small
from starmart.session import materialize

_SLICE_BYTES = 1 << 20
_GRID = 1 << 48


class Schedule:
    """Where each token of each queue goes, for queues of known size.

    ``sizes`` are tokens per queue and ``weights`` their target proportions; an empty
    queue leaves its share to the others.  No piece is shorter than ``least``
    tokens unless its queue runs out or a shift ends.
    """

    def __init__(self, sizes: list[int], weights: list[int], capacity: int, shift: int = 256, least: int = 64):
        self._sizes, self._weights = sizes, weights
        self._capacity, self._least, self._shift = capacity, least, shift
        self.total = sum(sizes)
        self.places = lru_cache(maxsize=64)(self._places)
        self.served = lru_cache(maxsize=256)(self._served)

    def _by_time(self, time: int) -> list[int]:
        # A queue of weight w has been served w tokens per unit of time, until it is empty.
        return [min(n, (2 * w * time + _GRID) // (2 * _GRID)) for n, w in zip(self._sizes, self._weights, strict=True)]

    def _served(self, shift: int) -> list[int]:
        """Tokens of every queue that all shifts before this one hold."""
        wanted = min(shift * self._shift * self._capacity, self.total)
        low = 0
        high = max(((n + 1) * _GRID // w + 1 for n, w in zip(self._sizes, self._weights, strict=True)), default=0)
        while high - low > 1:
            middle = (low + high) // 2
            if sum(self._by_time(middle)) <= wanted:
                low = middle
            else:
                high = middle
        served, soon = self._by_time(low), self._by_time(high)
        left = wanted - sum(served)
        for k in range(len(served)):
            more = min(left, soon[k] - served[k])
            served[k] += more
            left -= more
        return served

    def _room(self, shift: int) -> list[int]:
        """Lengths of a shift's sequences; what is left at the very end fills powers of two."""
        left = min(self.total - shift * self._shift * self._capacity, self._shift * self._capacity)
        room, left = [self._capacity] * (left // self._capacity), left % self._capacity
        return room + [1 << k for k in reversed(range(left.bit_length())) if left >> k & 1]

    def _places(self, shift: int) -> list[np.ndarray]:
        """For every queue, its pieces of a shift: first token, length, sequence and offset."""
        begin = self.served(shift)
        left = [b - a for a, b in zip(begin, self.served(shift + 1), strict=True)]
        at = list(begin)
        deficit = [0.0] * len(left)
        pieces: list[list[tuple[int, int, int, int]]] = [[] for _ in left]
        rooms = self._room(shift)
        for nth, length in enumerate(rooms):
            queues = [k for k, n in enumerate(left) if n]
            share = length / sum(self._weights[k] for k in queues)
            turn = nth % len(queues)
            order = queues[turn:] + queues[:turn]
            given = dict.fromkeys(order, 0)
            room = length
            last = nth == len(rooms) - 1
            for k in order:
                deficit[k] += share * self._weights[k]
                earned = left[k] if last else min(int(deficit[k]), left[k], room)
                if last or earned >= min(self._least, left[k]):
                    given[k] = earned
                    room -= earned
            # Queues that are owed most fill what is left, and pay for it later.
            while room:
                for k in sorted(order, key=lambda k: given[k] - deficit[k]):
                    more = min(room, left[k] - given[k], self._least)
                    given[k] += more
                    room -= more
            offset = 0
            for k in order:
                if given[k]:
                    pieces[k].append((at[k], given[k], shift * self._shift + nth, offset))
                    offset += given[k]
                    at[k] += given[k]
                    left[k] -= given[k]
                    deficit[k] -= given[k]
        return [np.array(p, np.int64).reshape(-1, 4) for p in pieces]

    def find(self, queue: int, begin: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """The pieces that tokens ``begin`` to ``end`` of a queue are cut into."""
        low, high = 0, -(-self.total // (self._shift * self._capacity))
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.served(middle)[queue] <= begin else (low, middle)
        while begin < end:
            places = self.places(low)[queue]
            row = max(int(np.searchsorted(places[:, 0], begin, "right")) - 1, 0)
            for start, length, sequence, offset in places[row:].tolist():
                stop = min(start + length, end)
                if begin < stop:
                    yield begin, stop - begin, sequence, offset + begin - start
                    begin = stop
                if begin == end:
                    break
            low += 1


def _encoded(df: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Ids of every text, and how many tokens of its queue came before it in its task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_path)
        ending = np.array([end_id], "<u2").tobytes()
        task = TaskContext.get().partitionId()
        before: dict[int, int] = {}
        for batch in batches:
            for first, stop in slices(batch.column(1), _SLICE_BYTES):
                part = batch.slice(first, stop - first)
                raw, bounds = text_buffer(part.column(1))
                texts = [raw[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                ids = [own + ending for own in words.encode(texts)]
                starts = []
                for queue, own in zip(part.column(2).to_pylist(), ids, strict=True):
                    starts.append(before.get(queue, 0))
                    before[queue] = starts[-1] + len(own) // 2
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(2),
                        pa.array(np.full(len(ids), task, np.int32)),
                        pa.array(starts, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["id", "queue", "task", "before", "ids"],
                )

    kind = df.schema["id"].dataType.simpleString()
    return df.mapInArrow(encode, f"id {kind}, queue int, task int, before long, ids binary")


def _weights(sources: list[str | None], sizes: list[int], shares: Mapping[str | None, float]) -> list[int]:
    unit = 1 << 40
    rest = 1 - sum(shares.get(s, 0) for s in sources)
    others = sum(n for s, n in zip(sources, sizes, strict=True) if s not in shares)
    if min(shares.values()) <= 0 or sum(shares.values()) > 1 or (others and rest <= 0):
        raise ValueError("shares must be positive and leave room for the sources without one")
    return [
        max(1, round(unit * (shares[s] if s in shares else rest * n / max(1, others)))) for s, n in zip(sources, sizes, strict=True)
    ]


def pack_mixture(
    df: DataFrame,
    id_column: str,
    text_column: str,
    source_column: str,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    shares: Mapping[str | None, float] | None = None,
    most_queues: int = 4096,
) -> DataFrame:
    """Cut all documents into pieces and fill sequences of ``capacity`` ids with them.

    A document is the ids of its text followed by ``end_id``.  ``shares`` gives the part of
    every sequence that a source should fill while it lasts; sources without one
    divide the rest by their sizes, as all do by default, which spreads each evenly over
    all sequences.  All sequences are full; the last tokens fill ones whose lengths are
    powers of two, so nothing is padded.

    Returns id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` per piece.  A null text is an empty one and still has its end id; a null
    source is a source of its own; repeated rows are packed one by one; an empty
    table gives no rows.  The ``most_queues`` sources with most documents (and those
    with a share) have queues of their own, all others share one.
    """
    docs = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(source_column).alias("source"))
    counted = docs.groupBy("source").count()
    largest = counted.orderBy(F.col("source").isin([s for s in shares or {} if s]).desc_nulls_last(), F.desc("count"), "source")
    sources = [r["source"] for r in largest.limit(most_queues).collect()]
    numbers = docs.sparkSession.createDataFrame([(s, k) for k, s in enumerate(sources)], "named string, queue int")
    queued = docs.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("named")), "left").select(
        "id", "text", F.coalesce("queue", F.lit(len(sources))).alias("queue")
    )
    stored = materialize(_encoded(queued, tokenizer_path, end_id), "encoded-documents")

    tokens = (F.octet_length("ids") / 2).cast("long")
    parts = stored.groupBy("queue", "task").agg(F.sum(tokens).alias("tokens"))
    parts = materialize(parts, "queue-parts")
    sizes = [0] * (len(sources) + 1)
    for row in parts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect():
        sizes[row["queue"]] = row["tokens"]
    if shares:
        weights = _weights([*sources, "\x00others"], sizes, shares)
    else:
        weights = [max(1, n) for n in sizes]
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("queue", "task", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    placed = stored.join(broadcast_if_small(bases, 24 * parts.count()), ["queue", "task"]).select(
        "id", "queue", (F.col("base") + F.col("before")).alias("begin"), "ids"
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule = Schedule(sizes, weights, capacity)
        for batch in batches:
            rows = []
            queues, begins = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for row, (queue, begin) in enumerate(zip(queues, begins, strict=True)):
                ids = np.frombuffer(batch.column(3)[row].as_buffer(), "<u2").astype("<u4")
                for at, length, sequence, offset in schedule.find(queue, begin, begin + len(ids)):
                    start = at - begin
                    rows.append((row, start, length, crc32(ids[start : start + length]), len(ids), sequence, offset))
            table = np.array(rows, np.int64).reshape(-1, 7)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), *(pa.array(table[:, k]) for k in range(1, 7))], names=names
            )

    names = [id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    kind = df.schema[id_column].dataType.simpleString()
    return placed.mapInArrow(place, f"`{id_column}` {kind}, " + ", ".join(f"`{n}` long" for n in names[1:]))
