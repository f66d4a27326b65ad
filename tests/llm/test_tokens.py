"""Token files and packing against the tokenizer run on each text alone."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orbit_analytics.llm.batches import small_batches
from orbit_analytics.llm.encoding import TextEncoder, encoder
from orbit_analytics.llm.folders import new_folder
from orbit_analytics.llm.packing import cut_lengths, pack_documents
from orbit_analytics.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def plain(tokenizer):
    single = Tokenizer.from_file(tokenizer)
    return lambda text: single.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_tokenizer(tokenizer, plain, odd_texts):
    encode = encoder(tokenizer)
    texts = [*odd_texts, "a \n b", "x\n y", "a\n ", "b.' c!'s d's", "  ", "é. ﬁ, ²! a　b 　c", "end.) (start", "<|endoftext|>", "a<|endoftext|>b c<|endoftext|>. <|endoftext|> d"]
    for _ in range(2):  # the second time from the cache
        for text, ids in zip(texts, encode.encode(texts)):
            assert np.frombuffer(ids, encode.dtype).tolist() == plain(text), text


def test_encoder_forgets_rare_words(tokenizer, plain, monkeypatch):
    monkeypatch.setattr("orbit_analytics.llm.encoding.CACHE_WORDS", 60)
    encode = encoder(tokenizer)
    encode.forget()
    for start in range(0, 300, 20):
        text = " ".join(["a usual word", *(f"rare{n}" for n in range(start, start + 20))])
        assert np.frombuffer(encode.encode([text])[0], encode.dtype).tolist() == plain(text)
        assert len(encode.words) <= 60
    assert "usual" in encode.words
    encode.forget()


def test_encoder_keeps_usual_words_for_the_next_task(tokenizer, plain, monkeypatch):
    monkeypatch.setattr("orbit_analytics.llm.encoding.KEPT_WORDS", 2)
    encode = TextEncoder(tokenizer)
    for i in range(3):
        encode.encode([f"so often usual common rare{i}"])
    encode.forget()
    assert len(encode.words) == 2 and encode.words.keys() <= {"often", "usual", "common"}
    text = "an often usual common text"
    assert np.frombuffer(encode.encode([text])[0], encode.dtype).tolist() == plain(text)


def test_files_round_trip(spark, make_docs, tokenizer, plain, odd_texts):
    docs, folder = make_docs(odd_texts), new_folder(spark, "tokens")
    rows = read_token_files(write_token_files(docs, folder, tokenizer, end_id=0), folder).collect()
    start = 0
    for row, text in zip(sorted(rows), odd_texts, strict=True):
        ids = [*plain(text), 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_files_take_null_and_repeated_ids(spark, make_docs, tokenizer):
    docs, folder = make_docs(["b", "a", "c", "c"], ids=[7, 7, None, None]), new_folder(spark, "tokens")
    rows = read_token_files(write_token_files(docs, folder, tokenizer), folder).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in rows] == [(None, 0), (None, 2), (7, 4), (7, 6)]
    empty = write_token_files(docs.limit(0), folder, tokenizer)
    assert read_token_files(empty, folder).count() == 0


@pytest.mark.parametrize("capacity", [64, 2048])
def test_pieces_cover_documents_and_fit(make_docs, tokenizer, plain, odd_texts, capacity):
    rows = pack_documents(make_docs(odd_texts), tokenizer, capacity, end_id=1, with_ids=True).toPandas()
    for doc_id, own in rows.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]]).tolist()
        assert ids == [*plain(odd_texts[doc_id]), 1] and (own["doc_tokens"] == len(ids)).all()
        assert own["start"].tolist() == np.append(0, own["length"].cumsum()[:-1]).tolist()
        assert own["ids_crc32"].tolist() == [zlib.crc32(x) for x in own["ids"]]
    assert rows["doc_id"].nunique() == len(odd_texts)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == np.append(0, own["length"].cumsum()[:-1]).tolist()
        assert own["length"].sum() <= capacity
    sequences = rows["sequence_id"].nunique()
    assert rows["sequence_id"].max() == sequences - 1
    assert rows["length"].sum() > 0.97 * capacity * (sequences - 1)


def test_cuts_keep_padding_low():
    for length in range(1, 2048):
        pieces = cut_lengths(length, 2048, 0.02)
        assert sum(pieces) == length and len(pieces) <= 5
        assert all(2048 - 2048 // p * p <= 0.02 * 2048 + 2048 // p for p in pieces)


def test_rows_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    rows = spark.range(2500).repartition(1).mapInArrow(sizes, "n long")
    with small_batches(spark):
        small = rows.checkpoint()
    assert sorted(r.n for r in small.collect()) == [500, 1000, 1000]
    assert [r.n for r in rows.collect()] == [2500]


def test_packing_an_empty_table(make_docs, tokenizer):
    assert pack_documents(make_docs(["x"]).limit(0), tokenizer).count() == 0
