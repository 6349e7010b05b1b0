"""Operators on small tables with null, empty, repeated and odd rows. All rows are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from starmart.llm import toxicity
from starmart.llm.fingerprints import compare_with_edits
from starmart.llm.html_text import extract_main_text
from starmart.llm.jaccard_join import Likeness, _marks, _whole_sets, link_similar_texts
from starmart.llm.license_scan import scan_licenses
from starmart.llm.packing import pack_documents
from starmart.llm.pieces import encode_and_decode
from starmart.llm.span_dedup import remove_repeated_passages
from starmart.llm.token_counts import count_tokens
from starmart.llm.vector_dedup import link_near_vectors

ODD = [(1, None), (2, ""), (3, " \n "), (4, "One two"), (5, "One two"), (6, "word " * 3000), (7, "<|endoftext|> é!")]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def _prose(rng, words):
    return " ".join(rng.choice("abcdefghij") + str(rng.randint(0, 400)) for _ in range(words))


def test_token_counts_and_packing_follow_the_tokenizers(spark, tokenizers):
    docs = _docs(spark, ODD)
    words, ids = (Tokenizer.from_file(f"{tokenizers}/{n}.json") for n in ("word_bpe_49k", "byte_bpe_50k"))
    counted = {r["doc_id"]: r for r in count_tokens(docs, "doc_id", "text", f"{tokenizers}/word_bpe_49k.json").collect()}
    placed = pack_documents(docs, "doc_id", "text", f"{tokenizers}/byte_bpe_50k.json", 2, 1024).collect()
    ends: dict[int, int] = {}
    for row in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 1024
    for doc, text in ODD:
        tokens = len(words.encode(text or "", add_special_tokens=False).ids)
        assert (counted[doc]["n_bytes"], counted[doc]["n_tokens"]) == (len((text or "").encode()), tokens)
        assert counted[doc]["over_limit"] == (tokens > 2048)
        own = [*ids.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in placed if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert sum(r["length"] for r in pieces) == len(own) and all(r["length"] == 1024 for r in pieces[1:])
        for r in pieces:
            part = np.array(own[r["start"] : r["start"] + r["length"]], "<u4").tobytes()
            assert r["ids_crc32"] == zlib.crc32(part)


def test_packing_accepts_very_long_white_space(spark, tokenizers):
    text = "a" + " " * 3_000_000 + "b\n" + "\n" * 1_000_000
    placed = pack_documents(_docs(spark, [(1, text)]), "doc_id", "text", f"{tokenizers}/byte_bpe_50k.json", 2).collect()
    ids = [*Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids, 2]
    assert sum(r["length"] for r in placed) == len(ids)
    for r in placed:
        assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes())


def test_fingerprints_compare_with_the_next_text(spark):
    rows = {r["doc_id"]: r for r in compare_with_edits(_docs(spark, ODD), "doc_id", "text").collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[4]["near_next"] == 1 and rows[1]["near_next"] == 1 and rows[5]["near_next"] < 0.2
    assert rows[4]["fingerprint"] == rows[5]["fingerprint"] and rows[1]["fingerprint"] == ""
    assert rows[4]["n_chars"] == 7
    assert compare_with_edits(_docs(spark, []), "doc_id", "text").count() == 0


def test_jaccard_groups_equal_brute_force(spark):
    rng = random.Random(4)
    base = [_prose(rng, 60) for _ in range(6)]
    rows = list(ODD[:5])
    for k in range(120):
        words = rng.choice(base).split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "edit" + str(rng.random())
        rows.append((100 + k, " ".join(words)))
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
                if linked and group[b] > group[a]:
                    group[b], changed = group[a], True
    found = link_similar_texts(_docs(spark, rows), "doc_id", "text", Likeness(4, 85, block_rows=16)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        doc: (len(sets[doc]), group[doc]) for doc in sets
    }


def test_marked_texts_are_found_without_a_join(spark):
    rows = [(k, f"made up text number {k}") for k in range(3000)]
    texts = _docs(spark, rows).toDF("id", "text")
    marks = _marks(texts.filter("id % 100 = 7").select("id"))
    assert marks.nbytes == _marks(texts.limit(0).select("id")).nbytes
    sets = _whole_sets(texts, marks, Likeness())
    found = {r["id"] for r in sets.collect()}
    assert set(range(7, 3000, 100)) <= found and len(found) < 40
    assert "Join" not in sets._jdf.queryExecution().executedPlan().toString()


def test_later_passages_go_and_first_ones_stay(spark):
    rng = random.Random(5)
    passage = ". ".join(_prose(rng, 9) for _ in range(7)) + "."
    own = [". ".join(_prose(rng, 8) for _ in range(4)) + "." for _ in range(4)]
    rows = [(1, own[0] + "\n" + passage), (2, own[1]), (3, own[2] + "\n" + passage + "\n" + own[3]), (4, None), (5, "Hi.")]
    docs = _docs(spark, [*rows, (6, passage)]).selectExpr("*", "1 AS n_removed", "'x' AS extra")
    found = {r["doc_id"]: r for r in remove_repeated_passages(docs, "doc_id", "text").collect()}
    assert found[1]["text"] == rows[0][1] and found[2]["text"] == own[1] and found[4]["text"] is None
    assert found[3]["text"] == own[2] + "\n" + own[3] and found[3]["n_removed"] == 7
    assert found[6]["text"] == "" and found[5]["text"] == "Hi." and found[5]["extra"] == "x"


def test_repeated_passages_go_without_whole_sentences(spark):
    rng = random.Random(8)
    passages = [_prose(rng, 50) for _ in range(60)]
    rows = [(k, f"{_prose(rng, 30)} {p} {_prose(rng, 30)}") for k, p in enumerate(passages * 2)]
    rows += [(900, "la " * 200), (901, _prose(rng, 200))]
    found = {r["doc_id"]: r for r in remove_repeated_passages(_docs(spark, rows), "doc_id", "text").collect()}
    texts = dict(rows)
    assert all(found[k]["text"] == texts[k] for k in [*range(60), 901])
    for k in range(60, 120):
        words, left = texts[k].split(), found[k]["text"].split()
        assert left[:30] == words[:30] and left[-30:] == words[-30:] and len(left) <= 90
        assert found[k]["n_sentences"] == found[k]["n_removed"] == 1
    assert found[900]["text"].split() == ["la"] * 20


def test_rows_that_share_an_id_are_texts_of_their_own(spark):
    rng = random.Random(10)
    one, two, three = (_prose(rng, 40) + "." for _ in range(3))
    rows = [(1, f"{one}\n{two}"), (1, f"{one}\n{two}"), (1, three), (2, two)]
    found = remove_repeated_passages(_docs(spark, rows).coalesce(1), "doc_id", "text").collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == [(1, ""), *sorted([(1, f"{one}\n{two}"), (1, three)]), (2, "")]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([centres, centres[:10].repeat(12, 0) + 0.05 * rng.normal(size=(120, 16)), centres[:3]])
    vectors = vectors.astype(np.float32).astype(float)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None] * 8)]
    found = link_near_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    counted = {r["vec_id"]: r["n_links"] for r in found}
    assert len(found) == len(rows) and all(counted[k] == 0 for k in range(900, 904))
    assert sum(counted.values()) >= 0.98 * links.sum() and all(counted[k] <= n for k, n in enumerate(links))


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(7)
    rows = [(k, _prose(rng, 40) + (" awful" if k % 4 == 0 else "")) for k in range(600)] + [(1000, None), (1001, "")]
    docs = _docs(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, label int")
    model = toxicity.fit(docs, "doc_id", "text", labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, "text", model).collect()}
    assert len(model.features) < 100 and len(scores) == 602
    assert min(scores[k] for k in range(400, 600, 4)) > 0.7 > 0.5 > max(scores[k] for k in range(401, 600, 4))
    nothing = toxicity.fit(docs, "doc_id", "text", labels.limit(0))
    assert toxicity.score(docs, "text", nothing).first()["score"] == 0.5


def test_scans_keep_odd_rows(spark, tokenizers):
    docs = _docs(spark, [*ODD, (8, "Under the MIT License.")])
    found = {r["doc_id"]: r for r in scan_licenses(docs, "doc_id", "text").collect()}
    assert found[8]["base_labels"] == found[8]["labels"] == "mit" and found[8]["first_word"] == 2
    assert found[1]["n_words"] == 0 and found[1]["labels"] == "" and found[1]["first_word"] is None
    decoded = {r["doc_id"]: r for r in encode_and_decode(docs, "doc_id", "text", f"{tokenizers}/piece_bpe_32k.model").collect()}
    assert len(decoded) == 8 and all(r["same"] for r in decoded.values())
    pages = spark.createDataFrame([(1, None, None), (1, "u", "<p>A</p>")], "page_id long, url string, html string")
    assert {(r["text"], r["n_chars"]) for r in extract_main_text(pages, "page_id", "url", "html").collect()} == {("", 0), ("A", 1)}


def test_vectors_link_within_each_length(spark):
    near = [[1.0, 0.0, 0.0, 0.01 * k] for k in range(4)]
    rows = [(0, [1.0]), (1, [2.0]), (2, [1.0, 0.0, 0.0]), *((10 + k, v) for k, v in enumerate(near)), (20, []), (21, [1.0, 0.0])]
    for some_rows in (rows, rows[::-1]):
        df = spark.createDataFrame(some_rows, "vec_id long, v array<double>")
        found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_near_vectors(df, "vec_id", "v").collect()}
        assert found == {0: (1, 0), 1: (1, 0), 2: (0, 2), 20: (0, 20), 21: (0, 21)} | {10 + k: (3, 10) for k in range(4)}
