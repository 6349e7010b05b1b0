"""Task-side code against brute force, without Spark. All texts are made up for the tests."""

from __future__ import annotations

import time
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from starmart.llm import words as words_module
from starmart.llm.fingerprints import Sketch, fingerprints, likeness
from starmart.llm.html_text import main_text
from starmart.llm.license_scan import LicenseScanner, SuffixAutomaton, _words
from starmart.llm.license_texts import NOTICES, PHRASES
from starmart.llm.packing import plan_best_fit
from starmart.llm.pieces import encode_texts, load_model
from starmart.llm.span_dedup import split_sentences
from starmart.llm.vector_dedup import Index, learn_grid
from starmart.llm.words import ALPHANUMERIC, SPACED, scan_words, shingle_hashes

TEXTS = ["Hello  World foo", "", "  a\tb", "x", "fooHello", "Äbc DEF" * 3, None, "end ", "a-b c1 ¿q?", "\n"]


@pytest.mark.parametrize("block", [1 << 20, 5])
@pytest.mark.parametrize(
    ("table", "pattern"),
    [(SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")],
)
def test_words_match_the_pattern(monkeypatch, block, table, pattern):
    monkeypatch.setattr(words_module, "_BLOCK", block)
    found = scan_words(pa.array(TEXTS), table)
    expected = [re.findall(pattern, t or "") for t in TEXTS]
    assert np.diff(found.first).tolist() == [len(w) for w in expected]
    spelled = [w.translate({c: c + 32 for c in range(65, 91)}) for ws in expected for w in ws]
    assert len(set(zip(spelled, found.hashes.tolist(), strict=True))) == len(set(spelled)) == len(set(found.hashes))


def test_shingles_ignore_case_and_texts_do_not_mix():
    hashes, text = shingle_hashes(scan_words(pa.array(["a b c", "A B C d", "", "x y"])), 3)
    assert text.tolist() == [0, 1, 1, 3]
    assert hashes[0] == hashes[1] and len(set(hashes.tolist())) == 3


def test_fingerprint_likeness_is_close_to_jaccard():
    rng = random.Random(1)
    pool = [str(rng.random()) for _ in range(900)]
    for kept in (0, 150, 300, 600):
        left, right = pool[:600], pool[600 - kept : 600] + pool[600 : 1200 - kept]
        a, b = fingerprints(pa.array([" ".join(left), " ".join(right)]), Sketch(shingle=1))
        union = len(set(left) | set(right))
        assert abs(likeness(a, b, Sketch()) - len(set(left) & set(right)) / union) < 0.09
    few = fingerprints(pa.array(["one two", "one two", None, " ", "one three"]), Sketch())
    assert few[0] == few[1] != few[4] and few[2] == few[3] == b""
    assert likeness(few[0], few[2], Sketch()) == 0 and likeness(few[2], few[3], Sketch()) == 1


def test_packing_plan_equals_best_fit_decreasing():
    rng = random.Random(2)
    for _ in range(150):
        capacity = rng.choice([7, 16, 64])
        lengths = [rng.randint(1, rng.choice([capacity, 3])) for _ in range(rng.choice([1, 40, 300]))]
        bins: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length, _, count, first, offset in plan_best_fit(dict(Counter(lengths)), capacity):
            for k in range(count):
                bins[first + k].append((offset, length))
        assert Counter(n for b in bins.values() for _, n in b) == Counter(lengths)
        for held in bins.values():
            held.sort()
            assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
            assert sum(n for _, n in held) <= capacity
        rooms: list[int] = []
        for length in sorted(lengths, reverse=True):
            fitting = [k for k, room in enumerate(rooms) if room >= length]
            if fitting:
                rooms[min(fitting, key=rooms.__getitem__)] -= length
            else:
                rooms.append(capacity - length)
        assert len(rooms) == len(bins)


def test_automaton_gives_the_longest_known_run():
    rng = random.Random(3)
    for _ in range(60):
        templates = [[rng.randint(0, 3) for _ in range(rng.randint(1, 9))] for _ in range(3)]
        automaton = SuffixAutomaton()
        for k, template in enumerate(templates):
            automaton.add(k, template)
        automaton.finish()
        runs = {tuple(t[i:j]) for t in templates for i in range(len(t)) for j in range(i, len(t) + 1)}
        text = [rng.randint(0, 4) for _ in range(25)]
        for k, (_, length) in enumerate(automaton.matches(text)):
            assert length == max(m for m in range(k + 2) if tuple(text[k + 1 - m : k + 1]) in runs)


def test_edited_notice_and_repeated_phrases_are_found():
    scanner = LicenseScanner(PHRASES, NOTICES)
    places, covered = scanner.scan([(0, _words(NOTICES["mit"].replace("granted", "given")))])
    assert not places and max(covered.values()) > 0.9
    places, _ = scanner.scan([(5, _words("cc by cc by the MIT License"))])
    assert places == [(5, 2), (7, 2), (10, 3)]


def test_pieces_equal_the_library(tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", "Hello  world ", "a" * 300 + " bb", "\n\n a\n", "日本語 🙂 <s> </s>", " " * 70, "tab\t é́", "ab" * 200]
    ids = [i.tolist() for i in encode_texts(texts, load_model(path), {})]
    assert ids == library.encode(texts)
    assert [load_model(path).decode(i) for i in ids] == texts


def test_main_text_leaves_out_other_parts():
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header><nav><ul><li>"
        "<a>Home</a></ul></nav><div class='cookie-notice'>We use cookies.</div><div id=content><h1>Big &amp; small</h1>"
        "<p>First <b>bold</b>\n text, with commas, and more.<p>Second text, also long enough, as it is.</div>"
        "<div class=sidebar><p>Other, stories, here.</p></div><div class=comments><p>Nice, post, this.</p></div>"
        "<footer>(c)</footer></body></html>"
    )
    expected = "Big & small\nFirst bold text, with commas, and more.\nSecond text, also long enough, as it is."
    assert main_text(page) == expected
    assert main_text("") == "" and main_text("<p>unclosed <b>text") == "unclosed text"


@pytest.mark.parametrize("name", ["layout has-sidebar", "with-banner", "header", "comments-open"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_marked_wrappers_keep_their_article(name, tag):
    body = "<p>First text, with commas, and more.</p><p>Second text, also long enough, as it is.</p>"
    page = (
        f"<body><p>Our site</p><div class='{name}'><div class='inner no-banner'><{tag}>{body}</{tag}></div>"
        "<div class=sidebar><article>Other, stories.</article></div></div>"
        "<div class=comments><p>Nice, post, this. " + "More, words. " * (0 if tag == "div" else 30) + "</p></div></body>"
    )
    text = main_text(page)
    assert "First text" in text and "Second text" in text and "Other" not in text and "Nice" not in text


def test_main_text_keeps_lead_and_end_beside_the_body():
    body = "".join(f"<p>Part {k} of the story, with commas, and more, goes on.</p>" for k in range(20))
    for inner in (f"<div>{body}</div>", f"<div><p>Second lead, here.</p><div>{body}</div></div>"):
        text = main_text(f"<body><div>Home</div><div><p>The lead.</p>{inner}<p>The end</p></div></body>").split("\n")
        assert text[0] == "The lead." and text[-1] == "The end" and len(text) == 22 + inner.count("Second")


def test_sentences_end_at_marks_and_line_breaks():
    sentences, _ = split_sentences(pa.array(["One two. Three?\nfour five\nsix", None, "x"]))
    assert np.diff(sentences.bounds).tolist() == [4, 0, 1]
    assert (sentences.end - sentences.first).tolist() == [2, 1, 2, 1, 1]
    sentences, _ = split_sentences(pa.array(['He said "go." Then (why?) left', "一。 二！」 三 é", 'a " b']))
    assert (sentences.end - sentences.first).tolist() == [3, 2, 1, 1, 1, 2, 3]


def test_vectors_visit_as_many_cells_as_the_recall_needs():
    rng = np.random.default_rng(9)
    points, aside = rng.normal(size=(2, 3000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    aside -= (aside * points).sum(axis=1, keepdims=True) * points
    near = 0.7 * points + 0.51**0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    grid = learn_grid(points, 6400, 0.7, Index(cell_rows=1))
    there, back = grid.nearest_cells(points), grid.nearest_cells(near)
    assert 256 < grid.visits < 6400
    assert ((there == back[:, :1]) | (back == there[:, :1])).any(axis=1).mean() > 0.985


def test_titles_in_marked_headers_stay_and_comments_go():
    body = "<p>" + "A long paragraph, with commas, of the article. " * 5 + "</p>"
    page = f"<body><article><header class='entry-header'><h1>Title</h1></header>{body}<div class='comments-area'><p>Nice, thanks.</p></div></article></body>"
    assert main_text(page).split("\n") == ["Title", ("A long paragraph, with commas, of the article. " * 5).strip()]


@pytest.mark.parametrize("tag", ["font", "div", "div class='ad'", "p"])
def test_unclosed_tags_take_time_in_proportion(tag):
    began = time.process_time()
    text = main_text("<body><article><p>First, a line.</p></article>" + f"<{tag}>word, </b></i>" * 50_000)
    assert "word," in text or "First, a line." in text
    assert time.process_time() - began < 20
