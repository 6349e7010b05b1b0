"""Stages of the corpus pipeline on odd rows, made up for the test."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_drop_copies(spark, tokenizers):
    first = " ".join(f"word{k}" for k in range(60)) + "."
    other = " ".join(f"term{k}" for k in range(60)) + "."
    texts = [(1, first), (2, first), (3, None), (4, ""), (5, other), (6, f"{other} And {first} End of it all.")]
    docs = spark.createDataFrame([(k, t, None, "web", None if t is None else len(t)) for k, t in texts], SCHEMA)

    unique = corpus_pipeline.without_near_copies(spark, docs, "")
    assert unique.columns == docs.columns
    assert sorted(r.doc_id for r in unique.collect()) == [1, 3, 4, 5, 6]

    cut = corpus_pipeline.without_repeated_passages(spark, unique, "")
    found = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == docs.columns and {1, 3, 4, 5} <= found.keys()
    assert (found[1].text, found[5].text, found[3].text) == (first, other, None)
    assert 6 not in found or ("word30" not in found[6].text and found[6].n_chars == len(found[6].text))

    pieces = corpus_pipeline.packed(spark, cut, "").collect()
    assert {r.doc_id for r in pieces} == found.keys()
