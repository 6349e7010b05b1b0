"""Best-fit-decreasing packing of tokenised documents into fixed-length sequences.

Lengths are whole numbers up to the sequence length, so the packing of all
documents is decided exactly on the histogram of their lengths: equal pieces are
placed together, and open sequences with equal room are kept as ranges.  The
plan has a bounded number of rows whatever the number of documents; finding
each piece its place in the plan is then parallel work.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.token_counts import load_tokenizer
from starmart.session import materialize

# How byte-level BPE cuts a text before it joins bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The byte that each character stands for in the vocabularies of byte-level tokenizer files.

    Printable bytes stand for themselves, the others follow from code point 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


# White space so long that the split pattern would exhaust the regex engine of the fast encoder.
_LONG_SPACE = re.compile(r"\s{10000}")


@lru_cache(maxsize=2)
def load_byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    value = byte_characters()
    ranks = {
        bytes(value[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokenize_pieces(
    df: DataFrame, id_column: str, text_column: str, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Token pieces of at most ``capacity`` ids: id, piece, start, length, ids_crc32, task, nth.

    A document's ids are those of the tokenizer followed by ``end_id``; a null
    text is an empty one.  Only documents longer than ``capacity`` are cut, and
    only their first piece may be shorter.  ``nth`` numbers the pieces of equal
    length within a ``task``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_byte_encoding(tokenizer_path)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        ending = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple[int, int, int, int, int, int]] = []
            for row in range(batch.num_rows):
                text = batch.column(1)[row].as_py() or ""
                if _LONG_SPACE.search(text):
                    own = load_tokenizer(tokenizer_path).encode(text, add_special_tokens=False).ids
                else:
                    own = encoding.encode_to_numpy(text, allowed_special="all")
                own = np.asarray(own, "<u4").tobytes()
                ids = memoryview(own + ending)
                total = len(ids) // 4
                start, stop = 0, total % capacity or capacity
                piece = 0
                while start < total:
                    length = stop - start
                    rows.append((row, piece, start, length, crc32(ids[4 * start : 4 * stop]), int(seen[length])))
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            table = np.array(rows, np.int64).reshape(-1, 6)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(table[:, 0])),
                    pa.array(table[:, 1].astype(np.int32)),
                    *(pa.array(table[:, k]) for k in (2, 3, 4)),
                    pa.array(np.full(len(table), task, np.int32)),
                    pa.array(table[:, 5]),
                ],
                names=[id_column, "piece", "start", "length", "ids_crc32", "task", "nth"],
            )

    kind = df.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return df.select(id_column, text_column).mapInArrow(encode, schema)


class OpenSequences:
    """Ranges of open sequences by room left, with a segment tree over the rooms.

    ``tightest(n)`` finds the smallest room of at least ``n`` that any open
    sequence has, in logarithmic time.
    """

    def __init__(self, capacity: int):
        self._width = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._width)
        self._ranges: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int, present: bool) -> None:
        node = room + self._width
        self._any[node] = present
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        node = length + self._width
        if self._any[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self._any[node + 1]:
                node += 1
                while node < self._width:
                    node = 2 * node if self._any[2 * node] else 2 * node + 1
                return node - self._width
            node //= 2
        return None

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self._ranges.setdefault(room, []).append((first, count))
            self._mark(room, True)

    def take(self, room: int) -> tuple[int, int]:
        ranges = self._ranges[room]
        taken = ranges.pop()
        if not ranges:
            self._mark(room, False)
        return taken


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Each row (length, first rank, count, first sequence, offset) places that many
    pieces of a length, from that rank on, into consecutive sequences.
    """
    moves = []
    sequences = OpenSequences(capacity)
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = sequences.tightest(length)
            if room is None:
                room, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            else:
                first, count = sequences.take(room)
            # The tightest sequence stays the tightest until the length no longer fits.
            fits = room // length
            full = min(count, left // fits)
            for begin, width, depth in ((first, full, fits), (first + full, int(full < count), left - full * fits)):
                depth = min(depth, fits)
                if not width or depth <= 0:
                    continue
                for k in range(depth):
                    moves.append((length, rank, width, begin, capacity - room + k * length))
                    rank += width
                left -= width * depth
                sequences.add(room - depth * length, begin, width)
                full = begin - first + width
            sequences.add(room, first + full, count - full)
    return moves


def pack_documents(
    df: DataFrame, id_column: str, text_column: str, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Place every document's token pieces in sequences of at most ``capacity`` ids.

    Returns id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``.  Every document has at least one piece, because its end id
    counts; repeated rows are packed one by one; an empty table gives no rows.
    """
    pieces = materialize(
        tokenize_pieces(df, id_column, text_column, tokenizer_path, end_id, capacity), "token-pieces"
    )
    in_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = in_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # At most ``capacity`` rows reach the driver.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    moves = np.array(sorted(plan_best_fit(histogram, capacity)), np.int64).reshape(-1, 5)
    most = np.int64(1 << 44)
    keys = moves[:, 0] * most + moves[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("base").to_numpy() + batch.column("nth").to_numpy()
            move = moves[np.searchsorted(keys, length * most + rank, "right") - 1] if len(rank) else moves[:0]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in (id_column, "piece", "start", "length", "ids_crc32")),
                    pa.array(move[:, 3] + rank - move[:, 1]),
                    pa.array(move[:, 4]),
                ],
                names=[id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    kind = df.schema[id_column].dataType.simpleString()
    schema = (
        f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long, "
        "sequence_id long, `offset` long"
    )
    return pieces.join(bases, ["length", "task"]).mapInArrow(place, schema)
