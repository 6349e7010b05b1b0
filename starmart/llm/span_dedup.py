"""Removing passages that occur in more than one place, by hashes of runs of sentence parts.

Texts are cut into sentences, and long sentences into parts, at places that depend
only on the words around them, so copies of a passage are cut alike wherever they
begin and end.  From every part the shortest run of consecutive parts with enough
words is hashed, forwards and backwards, so every part of a long passage lies in
some run that is whole within the passage.  Runs that occur more than once
anywhere are found by joins over the whole table, and every part covered by
such a run other than its first occurrence is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starmart.llm.words import Words, mix, run_sums, scan_words, slices, text_buffer
from starmart.session import Intermediates

_SLICE_BYTES = 4 << 20
# Any this many words in a row hold the end of a part.
_PART_WORDS = 10
_MARKS = [m.encode() for m in ".!?…。！？｡।؟۔"]
_CLOSERS = [c.encode() for c in "\"')]}’”»›」』）】"]
_MAY_END = np.ones(256, bool)
_MAY_END[np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ,;:-", np.uint8)] = False


@dataclass(frozen=True)
class Sentences:
    """Sentences, or parts of them, of a batch of texts: text number, first word, end word and first byte of each."""

    text: np.ndarray
    first: np.ndarray
    end: np.ndarray
    byte: np.ndarray
    bounds: np.ndarray  # text i has sentences bounds[i] to bounds[i + 1]


def _ends_with(raw: np.ndarray, start: np.ndarray, end: np.ndarray, symbols: list[bytes]) -> np.ndarray:
    """Length in bytes of the symbol that each word ends with, or 0."""
    found = np.zeros(len(end), np.int64)
    for size in {len(s) for s in symbols}:
        codes = [int.from_bytes(s) for s in symbols if len(s) == size]
        fits = np.flatnonzero(end - start >= size)
        tail = np.zeros(len(fits), np.int64)
        for k in range(size, 0, -1):
            tail = tail << 8 | raw[end[fits] - k]
        found[fits[np.isin(tail, codes)]] = size
    return found


def _sentence_ends(words: Words, texts: pa.Array) -> np.ndarray:
    """Whether each word is the last of its sentence."""
    raw, _ = text_buffer(texts)
    last = np.zeros(len(words.hashes), bool)
    if not len(last):
        return last
    at = np.flatnonzero(_MAY_END[raw[words.end - 1]])
    start, end = words.start[at], words.end[at].copy()
    for _ in range(3):
        end -= _ends_with(raw, start, end, _CLOSERS)
    last[at] = _ends_with(raw, start, end, _MARKS) > 0
    breaks = np.flatnonzero(raw[words.start[0] : words.end[-1]] == 10) + words.start[0]
    passed = np.searchsorted(breaks, words.start)
    last[:-1] |= (passed[1:] != passed[:-1]) | (words.text[1:] != words.text[:-1])
    last[-1] = True
    return last


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of every ``size`` values in a row."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def _part_ends(hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether each word ends a part: the lowest hash of some ``_PART_WORDS`` words without the end of a sentence."""
    if len(hashes) < _PART_WORDS:
        return last
    order = hashes.copy()
    order[:-1] += hashes[1:] * np.uint64(3)
    order = np.where(last, np.uint64(0), order | np.uint64(1))
    lowest = np.pad(_sliding(np.minimum, order, _PART_WORDS), _PART_WORDS - 1)
    return last | (_sliding(np.maximum, lowest, _PART_WORDS) == order)


def _spans(words: Words, last: np.ndarray, texts: int) -> Sentences:
    end = np.flatnonzero(last) + 1
    first = np.concatenate([[0], end[:-1]]) if len(end) else end
    text = words.text[first]
    return Sentences(text, first, end, words.start[first], np.searchsorted(text, np.arange(texts + 1)))


def split_sentences(texts: pa.Array) -> tuple[Sentences, np.ndarray]:
    """Cut texts at line breaks and after words that end in a full stop, question or exclamation mark.

    Closing quotes and brackets may follow the mark.  Returns the sentences and
    the hashes of all words.
    """
    words = scan_words(texts)
    return _spans(words, _sentence_ends(words, texts), len(texts)), words.hashes


def split_parts(texts: pa.Array) -> tuple[Sentences, np.ndarray, np.ndarray]:
    """Cut texts into sentences and long sentences into parts.

    Returns the parts, the number of the sentence that each belongs to, and the
    hashes of all words.
    """
    words = scan_words(texts)
    last = _sentence_ends(words, texts)
    parts = _spans(words, _part_ends(words.hashes, last), len(texts))
    return parts, (np.cumsum(last) - last)[parts.first], words.hashes


def sentence_runs(sentences: Sentences, hashes: np.ndarray, least_words: int) -> tuple[np.ndarray, ...]:
    """Distinct runs of at least ``least_words`` words: hash, text, first and last sentence of each."""
    n = len(sentences.first)
    if not n:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    each = np.arange(n)
    stop = np.searchsorted(sentences.end, sentences.first + least_words)
    start = np.searchsorted(sentences.first, sentences.end - least_words, "right") - 1
    first = np.concatenate([each, start])
    last = np.concatenate([stop, each])
    whole = (first >= 0) & (last < n)
    first, last = first[whole], last[whole]
    whole = sentences.text[first] == sentences.text[last]
    keys = np.unique(first[whole] * n + last[whole])
    first, last = keys // n, keys % n
    text = sentences.text[first]
    begin, end = sentences.first[first], sentences.end[last]
    offset = sentences.bounds[text]
    return mix(run_sums(hashes, begin, end) + (end - begin).astype(np.uint64)), text, first - offset, last - offset


def _runs(rows: DataFrame, keys: list[str], text_column: str, least_words: int) -> DataFrame:
    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(0), _SLICE_BYTES):
                part = batch.slice(begin, end - begin)
                parts, _, hashes = split_parts(part.column(0))
                run, text, first, last = sentence_runs(parts, hashes, least_words)
                own = [column.take(pa.array(text)) for column in part.columns[1:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run.view(np.int64)), *own, pa.array(first << 32 | last)], names=["run", *keys, "place"]
                )

    schema = ", ".join(f"{name} long" for name in ("run", *keys, "place"))
    return rows.select(text_column, *keys).mapInArrow(hash_runs, schema)


def remove_repeated_passages(
    df: DataFrame, id_column: str, text_column: str, least_words: int = 20
) -> DataFrame:
    """``df`` with repeated passages cut from the text, plus ``n_sentences`` and ``n_removed``.

    The first occurrence, by id and then by place, stays; all others go, within
    one text as well.  Every repeated passage of at least ``least_words`` + 30 words
    is found, and all of it goes but a few words at its edges where these are not
    the edges of sentences.  Shorter ones go if they hold whole parts with
    ``least_words`` words; passages of fewer words are never touched.
    ``n_removed`` counts the sentences that went in whole or in part.  Ids are whole
    numbers; rows that share an id are texts of their own, in the order in which
    they are read.  Null texts stay null, and texts without repeated passages stay
    as they are.
    """
    columns = [c for c in df.columns if c not in ("n_sentences", "n_removed")]
    kept = Intermediates()
    rows, keys = df.select(*columns, F.col(id_column).cast("long").alias("_id")), ["_id"]
    if not rows.groupBy("_id").count().filter("count > 1").isEmpty():
        # Stored, so that every later pass sees the same numbers.
        rows = kept.store(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")
        keys.append("_row")
    runs = _runs(rows, keys, text_column, least_words)
    # Runs to look up are stored before each join, so that the join can split the rows of a very frequent run.
    often = kept.store(runs.groupBy("run").count().filter(F.col("count") > 1).select("run"), "frequent-runs")
    repeated = kept.store(runs.join(often, "run"), "repeated-runs")
    firsts = kept.store(repeated.groupBy("run").agg(F.min(F.struct(*keys, "place")).alias("kept")), "first-places")
    # A run that overlaps its own first occurrence goes only from the end of that one on.
    same = F.struct(*keys) == F.struct(*[F.col(f"kept.{key}") for key in keys])
    free = F.when(same, (F.col("kept.place").bitwiseAND(0xFFFFFFFF) + 1) * (1 << 32))
    place = F.greatest(F.col("place"), free + F.col("place").bitwiseAND(0xFFFFFFFF))
    later = (
        repeated.join(firsts, "run")
        .filter(F.struct(*keys, "place") != F.col("kept"))
        .groupBy(*keys)
        .agg(F.collect_set(place).alias("_places"))
    )
    later = kept.store(later, "later-places")
    kept.remove(often, repeated, firsts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            for begin, end in slices(batch.column(at), _SLICE_BYTES):
                part = batch.slice(begin, end - begin)
                parts, sentence, _ = split_parts(part.column(at))
                opens = np.diff(sentence, prepend=-1) > 0
                raw, offsets = text_buffer(part.column(at))
                texts = part.column(at).to_pylist()
                removed = [0] * len(part)
                for row, places in enumerate(part.column(len(columns)).to_pylist()):
                    if not places:
                        continue
                    own = slice(parts.bounds[row], parts.bounds[row + 1])
                    gone = np.zeros(own.stop - own.start + 1, np.int64)
                    for place in places:
                        gone[place >> 32] += 1
                        gone[(place & 0xFFFFFFFF) + 1] -= 1
                    stays = np.cumsum(gone[:-1]) == 0
                    starts = np.append(parts.byte[own], offsets[row + 1])
                    removed[row] = len(np.unique(sentence[own][~stays]))
                    kept = [raw[starts[k] : starts[k + 1]].tobytes() for k in np.flatnonzero(stays)]
                    texts[row] = b"".join(kept).decode("utf-8", "replace").rstrip()
                arrays = list(part.columns[: len(columns)])
                arrays[at] = pa.array(texts, part.column(at).type)
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array(np.bincount(parts.text[opens], minlength=len(part))), pa.array(removed, pa.int64())],
                    names=[*columns, "n_sentences", "n_removed"],
                )

    fields = [f for f in df.schema.fields if f.name in columns]
    fields = [StructField(f.name, StringType()) if f.name == text_column else f for f in fields]
    schema = StructType([*fields, StructField("n_sentences", LongType()), StructField("n_removed", LongType())])
    return rows.join(later, keys, "left").select(*columns, "_places").mapInArrow(cut, schema)
