"""Periodic passages against a search of all periods. All rows are made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction
from hashlib import sha256

import numpy as np

from starmart.llm.word_runs import collapse_runs, find_runs


def _all_runs(words: list, least_words: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // least_repeats + 1):
        begin = 0
        while begin < len(words) - period:
            end = begin
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - begin + period
            if end > begin and length >= max(least_words, least_repeats * period):
                part = words[begin : begin + length]
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    found.add((begin, length, period))
            begin = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive(rng: random.Random) -> list[int]:
    words, kinds = [], rng.randint(1, 4)
    for _ in range(rng.randint(0, 5)):
        base = [rng.randrange(kinds) for _ in range(rng.randint(1, 9))]
        words += (base * 45)[: rng.randint(0, 45)]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(5)
    for _ in range(500):
        texts = [_repetitive(rng) for _ in range(rng.randint(1, 4))]
        first = np.cumsum([0, *map(len, texts)])
        numbers = np.repeat(np.arange(len(texts)), np.diff(first))
        found = find_runs(np.array([w for t in texts for w in t], np.int64), numbers)
        expected = [(s + first[k], n, p) for k, t in enumerate(texts) for s, n, p in _all_runs(t)]
        assert list(zip(*(f.tolist() for f in found), strict=True)) == expected


def test_collapsed_texts(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{w}" for w in _repetitive(rng)) for _ in range(40)]
    texts += [None, "", " \n", "no no no no no no\tYes", "No no no no no no", "é " * 9, "a b c d\n" * 5000, "a b c d\n" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS period")
    got = {r["doc_id"]: r for r in collapse_runs(docs, "doc_id", "text").collect()}
    assert sorted(got) == list(range(len(texts)))
    for doc, text in enumerate(texts):
        words = (text or "").split()
        runs = _all_runs(words) if len(words) < 1000 else [(0, 20_000, 4)]
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        top = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        row = got[doc]
        assert row["n_runs"] == len(runs)
        assert (row["start"], row["length"], row["period"]) == (top or (None,) * 3)
        assert row["exponent_milli"] == (top and 1000 * top[1] // top[2])
        assert row["runs_sha256"] == sha256(listed.encode()).hexdigest()
        assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    hashed = {r["doc_id"]: r["collapsed_sha256"] for r in collapse_runs(docs, "doc_id", "text", digest_only=True).collect()}
    assert hashed == {k: sha256(r["collapsed"].encode()).hexdigest() for k, r in got.items()}
    assert collapse_runs(docs.limit(0), "doc_id", "text").collect() == []
