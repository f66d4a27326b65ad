"""Aligned tokens against a walk along both tokenizers' tokens of each text alone."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from orbit_analytics.llm.token_alignment import coalesce_intervals, token_links

#: Made up for the test: repeats that the two sides cut differently, odd white space, names of special tokens.
ODD = ["a▁b", "ﬁ é ①", "x\t\ny", "<0x0A>", "日本 😀", "\x00a", "end  \n\n  x \n", "　a  b \x85", "\x1c a\x1cb", "x\r\n y\r\rz );\r\n\t q",
       "<s> </s>", "ha" * 400, "-=" * 300 + " " + "=" * 1000, "\n\na", "    ", "Ā ġ"]


@pytest.fixture(scope="module")
def pieces(tokenizer):
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def walk(tokenizer, pieces):
    """The groups of a text: ids of both sides between bytes where both end a token."""
    a, b = Tokenizer.from_file(tokenizer), SentencePieceProcessor(model_file=pieces)
    a.encode_special_tokens = True

    def groups(text):
        if not text:
            return []
        data = f" {text}".encode()
        encoded, ids_b = a.encode(f" {text}", add_special_tokens=False), b.encode(text)
        parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if b"".join(parts_b) != data or decoders.ByteLevel().decode(encoded.tokens) != f" {text}":
            return []
        ids_a, sizes = encoded.ids, [len(t) for t in encoded.tokens]  # a character stands for a byte
        found, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
        while i < len(sizes) or j < len(ids_b):
            if at_a == at_b and found[-1][0]:
                found.append(([], []))
            if at_a <= at_b:
                found[-1][0].append(ids_a[i])
                at_a, i = at_a + sizes[i], i + 1
            else:
                found[-1][1].append(ids_b[j])
                at_b, j = at_b + len(parts_b[j]), j + 1
        return found

    return groups


def test_links_equal_those_of_the_walk(make_docs, tokenizer, pieces, walk, odd_texts):
    texts = [*odd_texts, *ODD]
    groups = [walk(text) for text in texts]
    held = Counter()
    for own in groups:
        held.update({(a, b) for ours, theirs in own for a in ours for b in theirs})
    highest = Counter()
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    expected = []
    for number, own in enumerate(groups):
        links = [(a, b) for ours, theirs in own for a in ours for b in theirs]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        expected.append((number, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links),
                         sum(held[link] == highest[link[0]] for link in links), sum(held[link] for link in links),
                         hashlib.sha256(text.encode()).hexdigest() if own else ""))
    docs = make_docs(texts).withColumns({name: F.lit("x") for name in ("pairs", "links", "row", "count")})
    assert sorted(map(tuple, token_links(docs, tokenizer, pieces).collect())) == expected


def test_rows_are_documents_of_their_own(make_docs, tokenizer, pieces):
    rows = token_links(make_docs(["one two", "one two", "one", None], ids=[3, 3, None, None]), tokenizer, pieces).collect()
    assert sorted((r.doc_id or 0, r.n_groups, r.count_sum) for r in rows) == [(0, 0, 0), (0, 1, 3), (3, 2, 5), (3, 2, 5)]
    assert token_links(make_docs(["x"]).limit(0), tokenizer, pieces).count() == 0


def test_groups_end_where_a_start_reaches_the_largest_end():
    import numpy as np

    order, group = coalesce_intervals(np.array([4, 0, 2, 0, 6, 9]), np.array([6, 5, 4, 2, 9, 12]))
    assert order.tolist() == [3, 1, 2, 0, 4, 5] and group.tolist() == [0, 0, 0, 0, 1, 2]
