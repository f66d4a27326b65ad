"""Small tables that the tests of the corpus operators build."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents from texts; ids count from 0, and two sources take turns."""

    def make(texts, ids=None, langs=None, sources=None):
        ids = ids or range(len(texts))
        rows = [(i, t, langs[n] if langs else None, sources[n] if sources else f"s{n % 2}", None if t is None else len(t))
                for n, (i, t) in enumerate(zip(ids, texts))]
        return spark.createDataFrame(rows, DOCUMENT).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, repeated, odd white space, very long."""
    pick = random.Random(3)
    words = ["alpha", "Beta", "gamma.", "délta", "it's", "(eta)", "42", "x###", "日本語", "<|endoftext|>"]
    texts = [None, "", " ", "\n", "one", "One", "a  b", " lead", "trail ", "tab\t c\n  d", "one"]
    texts += [" ".join(pick.choices(words, k=pick.randrange(1, 60))) for _ in range(60)]
    return [*texts, " ".join(pick.choices(words, k=30_000)), texts[20], texts[20]]
