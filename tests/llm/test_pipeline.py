"""The corpus pipeline on a small table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, make_docs, tmp_path):
    base = "the quick brown fox jumps over the lazy dog and runs away from the angry farmer who shouts at it from his old house near the river"
    texts = [base, base.upper(), base + " bank", "12 !", None, "another text about something else", "another text about something else", "das ist ein anderer text"]
    docs = make_docs(texts, ids=[0, 1, 2, 3, 4, 5, 5, 7], langs=["en"] * 7 + ["de"], sources=["s"] * 8)
    docs = docs.withColumns({name: F.lit(name) for name in ("digest", "copies", "copy", "own_id", "own_text", "score", "lang_pred", "component", "mixed_id", "row_hash", "doc")})
    expected = [[0, 1, 2, 5, 5, 7], [1, 2, 5, 7], [1, 5, 7]]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected):
        columns = docs.columns
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == columns and all(r.digest == "digest" and r.score == "score" and r.copies == "copies" for r in docs.collect())
        assert sorted(r.doc_id for r in docs.collect()) == ids
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").checkpoint()
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= {1, 5, 7} and mixed.count() > 3
    assert corpus_pipeline.pack_sequences(spark, mixed, "").count() >= mixed.count()
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_only_near_copies_are_dropped_whatever_their_ids(spark, make_docs):
    base = "the quick brown fox jumps over the lazy dog and runs away from the angry farmer who shouts at it from his old house near the river"
    texts = ["one text about ships", "a second one about trees", "this is about houses", "and that about rain", base, base + " bank"]
    docs = make_docs(texts, ids=[None, None, 7, 7, None, None])
    kept = [r.text for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 5 and set(texts[:4]) < set(kept)


@pytest.mark.parametrize("lang", [None, "und"])
def test_documents_without_known_languages_stay(spark, make_docs, lang):
    docs = make_docs(["some words", "12 !", None, "другие слова", ""], langs=[lang] * 5)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(0, lang), (3, lang)]


def test_found_languages_decide_the_mix(spark, make_docs):
    english = "the house and the river are old but the people who live there are young and happy with it"
    german = "das Haus und der Fluss sind alt aber die Leute die dort wohnen sind jung und damit zufrieden"
    texts = [f"{english if n < 40 else german} {n}" for n in range(80)]
    known = [("en" if n < 40 else "de") if n % 4 else None for n in range(80)]
    docs = make_docs(texts, langs=known, sources=["a" if n < 40 else "b" for n in range(80)])
    docs = corpus_pipeline.keep_known_languages(spark, docs, "").checkpoint()
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").groupBy("lang").count().collect()
    # Source "a" weighs three times as much as "b", but each is the only one of its language.
    assert sorted((r.lang, r["count"]) for r in mixed) == [("de", 60), ("en", 60)]
