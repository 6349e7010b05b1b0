"""Token counts of whole texts, as a tokenizer file of the ``tokenizers`` library gives them.

Arrow batches go to the library in groups of about equal bytes and only lengths
come back.  Texts are cut at ASCII white space, where no token of a white-space
dropping vocabulary can reach across, so a long text never has to be encoded in
one piece and a word that recurs in a task is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.words import text_buffer

_BATCH_BYTES = 1 << 18
_REMEMBERED_WORDS = 500_000


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a JSON file, loaded once per worker process."""
    # A Spark task has one core; the library's own threads would only compete with other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_balanced(words: Iterable[bytes], most_bytes: int = _BATCH_BYTES) -> Iterator[list[bytes]]:
    """Group words into lists of about ``most_bytes`` bytes; a longer word stands alone."""
    group: list[bytes] = []
    held = 0
    for word in words:
        if group and held + len(word) > most_bytes:
            yield group
            group, held = [], 0
        group.append(word)
        held += len(word)
    if group:
        yield group


class WordLengths(dict):
    """Token counts by word, filled in batches; it forgets all words when it holds too many."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = load_tokenizer(path)

    def learn(self, words: list[bytes]) -> None:
        new = {w for w in words if w not in self}
        if len(self) + len(new) > _REMEMBERED_WORDS:
            self.clear()
            new = set(words)
        for group in byte_balanced(new):
            texts = [w.decode("utf-8", "replace") for w in group]
            encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            self.update(zip(group, map(len, encoded), strict=True))


def _safe_parts(text: memoryview, most_bytes: int = 1 << 22) -> Iterator[bytes]:
    """A text in parts that end at ASCII white space (or where the text ends)."""
    at = 0
    while at < len(text):
        part = bytes(text[at : at + most_bytes])
        if at + most_bytes < len(text):
            cut = max(part.rfind(b" "), part.rfind(b"\n"))
            while cut < 0 and at + len(part) < len(text):
                part += bytes(text[at + len(part) : at + len(part) + most_bytes])
                cut = max(part.rfind(b" "), part.rfind(b"\n"))
            if cut >= 0:
                part = part[: cut + 1]
        yield part
        at += len(part)


def count_tokens(
    df: DataFrame, id_column: str, text_column: str, tokenizer_path: str, limit: int = 2048
) -> DataFrame:
    """One row per row of ``df``: id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Counts are those of the library for the whole text without added special
    tokens; special strings inside a text are handled as its default.  The
    vocabulary must drop white space.  A null text counts as an empty one: no
    bytes, no tokens.  Repeated rows are counted one by one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordLengths(tokenizer_path)
        for batch in batches:
            raw, bounds = text_buffer(batch.column(1))
            view = memoryview(raw)
            sizes, totals = [], []
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                total = 0
                for part in _safe_parts(view[begin:end]):
                    words = part.split()
                    try:
                        total += sum(map(known.__getitem__, words))
                    except KeyError:
                        known.learn(words)
                        total += sum(map(known.__getitem__, words))
                sizes.append(end - begin)
                totals.append(total)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(totals, pa.int64()),
                    pa.array([t > limit for t in totals], pa.bool_()),
                ],
                names=[id_column, "n_bytes", "n_tokens", "over_limit"],
            )

    kind = df.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean"
    return df.select(id_column, text_column).mapInArrow(encode, schema)
