"""Token ids of whole texts, piece by piece.

For tokenizers that ignore case and white space, and that always split between a
letter and a digit or mark, a text's ids are those of its words and marks, one after
another. Each distinct piece is therefore encoded once for a task, and a text's ids
are looked up. Apostrophes stay with their neighbours, as in "don't".

The tokenizer finds its added tokens, such as an end-of-text mark, in the text as it
was written, before any other rule. A text that contains one is encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import cache
from unicodedata import is_normalized

import numpy as np

from jobsift.llm.blocks import LOWER, Block, span_hashes, word_spans

#: Words remembered by a worker, about 22 bytes each, before it starts afresh.
REMEMBERED = 1 << 20

_DIGIT = re.compile("[0-9]")
_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = True
#: ASCII digits and marks that never join a letter before or after them.
_APART = np.zeros(256, bool)
_APART[[c for c in range(33, 127) if not chr(c).isalpha() and chr(c) != "'"]] = True


def pieces(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text number) of the words of a lower-case block, marks split from letters."""
    starts, ends, doc = word_spans(block)
    letter, apart = _LETTERS[block.data], _APART[block.data]
    cuts = np.flatnonzero((letter[1:] & apart[:-1]) | (apart[1:] & letter[:-1])) + 1
    word = np.searchsorted(starts, cuts, "right") - 1
    inside = (word >= 0) & (cuts > starts[word]) & (cuts < ends[word]) if len(starts) else np.zeros(len(cuts), bool)
    cuts, word = cuts[inside], word[inside]
    return np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts])), np.sort(np.concatenate([doc, doc[word]]))


class WordTokenizer:
    """Encodes blocks of texts with a ``tokenizers`` file that ignores case and white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # The same vocabulary for words of lower-case letters only, which need neither
        # normalising nor splitting.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        (self.digit,) = self.tokenizer.encode("0", add_special_tokens=False).ids
        self.largest = max(self.tokenizer.get_vocab().values())
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.uint32)
        self.counts = np.zeros(0, np.uint32)
        self.ids = np.zeros(0, np.uint16 if self.largest < 1 << 16 else np.uint32)

    def _learn(self, words: list[str], keys: np.ndarray) -> None:
        # Thousands of words are encoded as one text, with a digit after each to tell them
        # apart; a digit is always a token of its own. Words with digits go one by one.
        found: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(words)
        plain = [w.isalpha() and (w.isascii() or (w == w.lower() and is_normalized("NFC", w))) for w in words]
        mixed = [not p and not _DIGIT.search(w) for p, w in zip(plain, words, strict=True)]
        for encoder, chosen in ((self.letters, plain), (self.tokenizer, mixed)):
            at = np.flatnonzero(chosen).tolist()
            for first in range(0, len(at), 4000):
                part = at[first : first + 4000]
                text = " 0 ".join([words[i] for i in part]) + " 0"
                ids = np.array(encoder.encode(text, add_special_tokens=False).ids, np.uint32)
                ends = np.flatnonzero(ids == self.digit)
                for i, start, end in zip(part, np.concatenate([[0], ends[:-1] + 1]).tolist(), ends.tolist(), strict=True):
                    found[i] = ids[start:end]
        for i in np.flatnonzero(~(np.array(plain) | np.array(mixed))).tolist():
            found[i] = np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, np.uint32)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, *found], dtype=self.ids.dtype, casting="same_kind")
        at = np.searchsorted(self.keys, keys)  # both are in order
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, starts)
        self.counts = np.insert(self.counts, at, counts)

    def _with_added(self, block: Block) -> list[int]:
        """Numbers of the texts that contain an added token."""
        raw, found = block.data.tobytes(), set()
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                i = int(np.searchsorted(block.bounds, at, "right")) - 1
                if at + len(token) <= block.bounds[i + 1]:
                    found.add(i)
                    at = raw.find(token, int(block.bounds[i + 1]))
                else:
                    at = raw.find(token, at + 1)
        return sorted(found)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, number of ids of each text)."""
        ids, counts = self._encode_words(block)
        whole = self._with_added(block)
        if not whole:
            return ids, counts
        ends, parts, done = np.cumsum(counts), [], 0
        for i in whole:
            text = block.data[block.bounds[i] : block.bounds[i + 1]].tobytes().decode()
            own = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ids.dtype)
            parts += [ids[done : ends[i] - counts[i]], own]
            done, counts[i] = ends[i], len(own)
        return np.concatenate([*parts, ids[done:]]), counts

    def _encode_words(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """What ``encode`` gives for texts without added tokens."""
        block = Block(block.first, LOWER[block.data], block.bounds)
        starts, ends, doc = pieces(block)
        keys, first, back = np.unique(span_hashes(block.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        near = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[near] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            raw = block.data.tobytes()
            self._learn([raw[starts[i] : ends[i]].decode() for i in first[new]], keys[new])
        at = np.searchsorted(self.keys, keys)[back]
        counts = self.counts[at].astype(np.int64)
        offsets = np.cumsum(counts) - counts
        total = int(counts.sum())
        ids = self.ids[np.repeat(self.starts[at] - offsets, counts) + np.arange(total)]
        return ids, np.bincount(doc, weights=counts, minlength=len(block)).astype(np.int64)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, with the words of its earlier tasks."""
    return WordTokenizer(path)
