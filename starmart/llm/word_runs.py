"""Passages that repeat one group of words over and over, found by naming basic factors.

Every stretch of 1, 2, 4, 8, ... words gets a number, equal for equal stretches, built
from the numbers of its two halves.  Where a stretch occurs again before it has ended
(so within twice the length of its half), the distance is a possible period; places
in a row with the same distance form one periodic passage, and the outermost of
them tell how far it extends.
Stretches that occur once in their text drop out, so ordinary prose costs little.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.words import text_buffer

_BATCH_WORDS = 1 << 17


def find_runs(
    words: np.ndarray, text: np.ndarray, least_words: int = 6, least_repeats: int = 4
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All periodic passages of several texts laid end to end: first word, words, and period.

    ``words`` holds a number per word, ``text`` the ascending number of its text.  A passage
    has the smallest period it can have, cannot be extended with it on either
    side, and holds at least ``least_words`` words and ``least_repeats`` periods
    (three or more, which makes its place in the chain of occurrences unique).
    """
    if least_repeats < 3:
        raise ValueError("a passage needs at least three periods")
    total = len(words)
    found = []
    # Number of the stretch that starts at each word; -1 where it occurs nowhere else in its text.
    name = np.full(total, -1, np.int64)
    at = np.arange(total)
    key = text.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
    length = 1
    while len(at):
        order = np.lexsort((at, key))
        at, key = at[order], key[order]
        same = key[1:] == key[:-1]
        gap = at[1:] - at[:-1]
        # The next occurrence proposes a period to the shortest stretch that is as long.
        near = np.flatnonzero(same & (gap <= length) & (2 * gap > length))
        begin, period = at[near], gap[near]
        order = np.lexsort((begin, period))
        begin, period = begin[order], period[order]
        first = np.ones(len(begin), bool)
        first[1:] = (begin[1:] != begin[:-1] + 1) | (period[1:] != period[:-1])
        edge = np.flatnonzero(first)
        last = np.append(edge[1:], len(begin)) - 1 if len(edge) else edge
        words_held = begin[last] - begin[edge] + length + period[edge]
        long = words_held >= np.maximum(least_words, least_repeats * period[edge])
        found.append(np.stack([begin[edge][long], words_held[long], period[edge][long]]))

        # Stretches of twice the length start where both halves occur more than once.
        repeated = np.zeros(len(at), bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        number = np.cumsum(np.append(True, ~same)) if len(at) else at
        name[:] = -1
        name[at[repeated]] = number[repeated]
        at = np.sort(at[repeated])
        at = at[at + length < total]
        at = at[(name[at + length] >= 0) & (text[at] == text[at + length])]
        key = name[at] * (total + 1) + name[at + length]
        length *= 2
    start, held, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, start))
    return start[order], held[order], period[order]


def _report(words: list[bytes], start: list[int], held: list[int], period: list[int]) -> tuple:
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in zip(start, held, period, strict=True))
    best = None
    keep = words
    if start:
        best = 0
        for k in range(1, len(start)):
            ahead = held[k] * period[best] - held[best] * period[k]
            if ahead > 0 or (ahead == 0 and (start[k], period[k]) < (start[best], period[best])):
                best = k
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, np.add(start, period), 1)
        np.add.at(dropped, np.add(start, held), -1)
        keep = [words[k] for k in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
    top = (None,) * 4 if best is None else (start[best], held[best], period[best], 1000 * held[best] // period[best])
    return len(start), *top, sha256(listed.encode()).hexdigest(), b" ".join(keep)


def collapse_runs(
    df: DataFrame,
    id_column: str,
    text_column: str,
    least_words: int = 6,
    least_repeats: int = 4,
    digest_only: bool = False,
) -> DataFrame:
    """Describe the periodic passages of every text and keep one period of each.

    Words are separated by ASCII white space and compared exactly.  Returns one
    row per row of ``df``: id, ``n_runs``; ``start`` (first word, from 0),
    ``length``, ``period`` and ``exponent_milli`` (thousandths of length / period)
    of the passage with the most repeats (nulls if there is none);
    ``runs_sha256`` of the list of all passages; and ``collapsed``, the words left
    joined by single spaces, or only its hash ``collapsed_sha256``.  A null text is
    an empty one, repeated rows are handled one by one.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_buffer(batch.column(1))
            view = memoryview(raw)
            ids = batch.column(0)
            done = 0
            texts: list[list[bytes]] = []
            held = 0
            for row, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                texts.append(bytes(view[begin:end]).split())
                held += len(texts[-1])
                if held >= _BATCH_WORDS or row == batch.num_rows - 1:
                    yield report(ids.slice(done, len(texts)), texts)
                    done, texts, held = row + 1, [], 0

    def report(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        words = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], np.int64)
        first = np.cumsum([0, *map(len, texts)])
        start, held, period = find_runs(words, np.repeat(np.arange(len(texts)), np.diff(first)), least_words, least_repeats)
        cut = np.searchsorted(start, first)
        rows = []
        for k, own in enumerate(texts):
            part = slice(cut[k], cut[k + 1])
            rows.append(_report(own, (start[part] - first[k]).tolist(), held[part].tolist(), period[part].tolist()))
        columns = list(zip(*rows, strict=True))
        left = [sha256(t).hexdigest() for t in columns[6]] if digest_only else [t.decode() for t in columns[6]]
        return pa.RecordBatch.from_arrays(
            [ids, *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5]), pa.array(left, pa.string())],
            names=names,
        )

    last = "collapsed_sha256" if digest_only else "collapsed"
    names = [id_column, "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", last]
    kind = df.schema[id_column].dataType.simpleString()
    schema = (
        f"`{id_column}` {kind}, n_runs long, start long, length long, period long, exponent_milli long, "
        f"runs_sha256 string, {last} string"
    )
    return df.select(id_column, text_column).mapInArrow(describe, schema)
