"""Token ids of whole texts, encoded word by word with a bounded cache.

A byte-level BPE tokenizer splits a text into words before it merges bytes,
and a word takes the single space in front of it.  Cutting a text at single
spaces therefore never changes its ids, so each distinct word is encoded
once per task and a text is the concatenation of its words' ids.  Texts
where a cut could fall inside a run of white space are encoded whole.
"""

from __future__ import annotations

import pickle
from functools import lru_cache
from itertools import islice

import numpy as np

#: Words kept by a task (some 60 MB); beyond this, those met in one batch of texts only are dropped.
CACHE_WORDS = 250_000
#: Words that a worker keeps for its next task (some 6 MB).
KEPT_WORDS = 40_000
#: Texts of new words encoded at a time.
CHUNKS = 8
#: A run of these after a letter or digit is always split off a word.
ENDINGS = ".,;:!?#$%&*()[]\"-"


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``, adding no special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u2") if max(vocabulary.values()) < 2**16 else np.dtype("<u4")
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.words: dict[str, bytes] = {}
        self.met_once: set[str] = set()

    def _learn(self, pieces: set[str]) -> None:
        """Encode unseen pieces; what is left without their endings is joined by spaces into a few long texts."""
        ended, new = [], set()
        for piece in pieces:
            if piece and not piece[0].isspace() and piece[0] != "\u180e":
                word = piece.rstrip(ENDINGS)
                if word != piece and word and word[-1].isalnum():
                    ended.append((piece, word, piece[len(word):]))
                    piece = word
                if piece not in self.words:
                    new.add(piece)
        new = list(new)
        chunks = [new[i:i + 2000] for i in range(0, len(new), 2000)]
        few = (chunks[i:i + CHUNKS] for i in range(0, len(chunks), CHUNKS))
        encoded = (x for part in few for x in self.tokenizer.encode_batch_fast([" " + " ".join(c) for c in part], add_special_tokens=False))
        for chunk, own in zip(chunks, encoded):
            ids = np.array(own.ids, self.dtype)
            starts = np.flatnonzero(self.opens_word[ids])
            if len(starts) != len(chunk):
                raise ValueError("the tokenizer does not keep a word's leading space")
            data, size = ids.tobytes(), self.dtype.itemsize
            bounds = (np.append(starts, len(ids)) * size).tolist()
            self.words.update(zip(chunk, [data[a:b] for a, b in zip(bounds, bounds[1:])]))
        endings = list({ending for _, _, ending in ended})
        ids = {e: np.array(x.ids, self.dtype).tobytes() for e, x in zip(endings, self.tokenizer.encode_batch_fast(endings, add_special_tokens=False))}
        self.words.update([(piece, self.words[word] + ids[ending]) for piece, word, ending in ended])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed integers of ``dtype``; null counts as empty."""
        split = [(t or "").split(" ") for t in texts]
        present = set().union(*(s[1:] for s in split))
        unseen = present - self.words.keys()
        self.met_once -= present
        if len(self.words) + len(unseen) > CACHE_WORDS:
            for word in self.met_once:
                self.words.pop(word, None)
            self.met_once = set()
        if len(self.words) + len(unseen) > CACHE_WORDS:
            self.words = {word: self.words[word] for word in present - unseen}
        self.met_once |= unseen
        self._learn(unseen)
        heads = self.tokenizer.encode_batch_fast([s[0] for s in split], add_special_tokens=False)
        out = []
        for text, pieces, head in zip(texts, split, heads):
            try:
                first = np.array(head.ids, self.dtype).tobytes()
                out.append(first + b"".join(map(self.words.__getitem__, pieces[1:])))
            except KeyError:  # a space followed by white space or by the end
                whole = self.tokenizer.encode(text, add_special_tokens=False).ids
                out.append(np.array(whole, self.dtype).tobytes())
        return out

    def forget(self) -> None:
        """Drop all but the usual words, so that an idle worker holds little memory."""
        # Words come in the order in which they were first met, the usual ones early.
        usual = islice(((word, ids) for word, ids in self.words.items() if word not in self.met_once), KEPT_WORDS)
        packed = pickle.dumps(list(usual))
        self.words, self.met_once = {}, set()
        # Made anew they lie side by side; left where they are, each would hold on to memory around it.
        self.words = dict(pickle.loads(packed))


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for ``path``, shared by its tasks."""
    return TextEncoder(path)
