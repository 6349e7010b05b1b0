"""Mixture packing: every token in one place, sources in proportion. All rows are made up for the tests."""

from __future__ import annotations

import collections
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.mixture_packing import Schedule, pack_mixture
from starmart.llm.word_ids import WordIds


def _sequences(schedule: Schedule, sizes: list[int], rng: random.Random) -> dict[int, collections.Counter]:
    """Tokens per queue of every sequence; documents of random lengths meet no gap and no overlap."""
    placed = collections.defaultdict(list)
    for queue, size in enumerate(sizes):
        begin = 0
        while begin < size:
            end = min(size, begin + rng.randint(1, max(1, size // 5)))
            at = begin
            for start, length, sequence, offset in schedule.find(queue, begin, end):
                assert start == at and length > 0
                at += length
                placed[sequence].append((offset, length, queue))
            assert at == end
            begin = end
    found = {}
    for sequence, pieces in placed.items():
        at, found[sequence] = 0, collections.Counter()
        for offset, length, queue in sorted(pieces):
            assert offset == at
            at += length
            found[sequence][queue] += length
    assert sorted(found) == list(range(len(found)))
    return found


def test_all_tokens_of_any_queues_are_placed_once():
    rng = random.Random(3)
    for _ in range(60):
        sizes = [rng.choice([0, 1, rng.randint(1, 50), rng.randint(1, 5000)]) for _ in range(rng.randint(1, 8))]
        weights = [rng.randint(1, 1000) for _ in sizes]
        capacity = rng.choice([8, 64, 100])
        schedule = Schedule(sizes, weights, capacity, shift=rng.choice([1, 4, 16]), least=rng.choice([1, 8]))
        lengths = [sum(c.values()) for c in _sequences(schedule, sizes, rng).values()]
        assert all(n == capacity or n & (n - 1) == 0 for n in lengths)


def test_every_sequence_keeps_the_proportions():
    sizes = [600_000, 300_000, 90_000, 9_000]
    found = _sequences(Schedule(sizes, sizes, 2048, least=64), sizes, random.Random(1))
    for number in range(len(found) - 12):
        for queue, size in enumerate(sizes):
            # Off by what is too short for a piece, never by more.
            assert abs(found[number][queue] - 2048 * size / sum(sizes)) <= 128
        # Deficits are carried, so no queue falls behind over many sequences.
        served = sum(found[k][3] for k in range(number + 1))
        assert abs(served - 2048 * (number + 1) * sizes[3] / sum(sizes)) <= 128


def test_shares_hold_while_sources_last():
    sizes = [50_000, 50_000]
    found = _sequences(Schedule(sizes, [3, 1], 1000), sizes, random.Random(1))
    assert all(abs(found[k][0] - 750) <= 64 for k in range(60))
    assert all(found[k][1] == 1000 for k in range(70, 100))


@pytest.fixture(scope="module")
def word_file(tokenizers):
    return f"{tokenizers}/word_bpe_49k.json"


def test_word_ids_are_those_of_the_library(word_file):
    rng = random.Random(2)
    signs = "abcdefghijklmnopqrstuvwxyzABC0123'!.,-<|>/_éÉßñÑüÜĳŉſžŸ÷ØłıİΣσжЖ日é \n\t\x01\x00\x0b "
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["<|endoftext|>", "a<|endoftext|>b it's", "", "w" * 5000]
    library = Tokenizer.from_file(word_file)
    got = WordIds(word_file).encode([t.encode() for t in texts])
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_pieces_of_odd_documents(spark, word_file):
    rows = [(1, None, "a"), (2, "", None), (3, "One two", "b"), (3, "One two", "b"), (4, "word é " * 4000, "a"), (5, " \n", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS queue", "2 AS ids")
    library = Tokenizer.from_file(word_file)
    for settings in ({}, {"shares": {"a": 0.5}}, {"most_queues": 1}):
        placed = pack_mixture(docs, "doc_id", "text", "source", word_file, 1, capacity=256, **settings).collect()
        ends = collections.Counter()
        for row in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
            assert row["offset"] == ends[row["sequence_id"]]
            ends[row["sequence_id"]] += row["length"]
        assert all(n == 256 or n & (n - 1) == 0 for n in ends.values())
        for doc, text, _ in set(rows) - {rows[2]}:
            ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
            pieces = sorted((r for r in placed if r["doc_id"] == doc), key=lambda r: r["start"])
            assert sum(r["length"] for r in pieces) == len(ids)
            for r in pieces:
                assert r["doc_tokens"] == len(ids)
                assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes())
        assert sum(r["length"] for r in placed if r["doc_id"] == 3) == 2 * 3
    assert pack_mixture(docs.limit(0), "doc_id", "text", "source", word_file, 1).collect() == []


def test_shares_must_leave_room_for_other_sources(spark, word_file):
    docs = spark.createDataFrame([(1, "x", "a"), (2, "y", "b")], "doc_id long, text string, source string")
    with pytest.raises(ValueError):
        pack_mixture(docs, "doc_id", "text", "source", word_file, 1, shares={"a": 1.0})
