"""Token ids of byte-level BPE tokenizers, made from each different piece of text between white space.

These tokenizers first split a text where white space gives way to other characters: a space goes with the word behind it, other
white space stays by itself, and so do marks behind a word.  No token crosses such a split, so a word that was seen
before costs a lookup.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tidelog.llm.packing import WordEncoder
from tidelog.llm.spans import byte_runs
from tidelog.llm.words import run_hashes, text_bytes

_SPLITS = np.zeros(256, bool)
_SPLITS[[*b" \t\n\r"]] = True
_OTHER_SPACE = np.zeros(256, bool)
_OTHER_SPACE[[0x0B, 0x0C, *range(0x1C, 0x20)]] = True
_MOST_IDS = 16_000_000  # ids a worker remembers
_AT_ONCE = 5000  # words tokenized at once, as each result takes a kilobyte for a moment
_MARK = np.zeros(256, bool)
_MARK[[*b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = True
_LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha())
_ASCII_WORD = np.zeros(256, bool)
_ASCII_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True


def _other_space(data: np.ndarray) -> np.ndarray:
    """Where white space lies that isn't space, tab or a line end; a few other characters count as well."""
    at = np.flatnonzero(_OTHER_SPACE[data])
    lead = np.flatnonzero((data == 0xC2) | (data >= 0xE1) & (data <= 0xE3))
    one, two = data[lead + 1], data[np.minimum(lead + 2, len(data) - 1)]
    latin = (data[lead] == 0xC2) & ((one == 0x85) | (one == 0xA0))
    general = (data[lead] == 0xE2) & ((one == 0x80) & ((two <= 0x8A) | (two >= 0xA8) & (two <= 0xAF)) | (one == 0x81) & (two == 0x9F))
    others = (data[lead] == 0xE1) & ((one == 0x9A) | (one == 0xA0)) | (data[lead] == 0xE3) & (one == 0x80) & (two == 0x80)
    return np.concatenate([at, lead[latin | general | others]])


class ByteEncoder(WordEncoder):
    """Ids of whole texts for a byte-level tokenizer that splits before words and adds no space in front.

    Special tokens written out in a text are ordinary text.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = True
        self.model = self.full.model
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes = str.maketrans({c: split.pre_tokenize_str(c)[0][0] for c in " " + _LETTERS})
        self.letters = frozenset(" " + _LETTERS)
        self.forget()

    def encode_words(self, words: list[str]) -> list[list[int]]:
        out: list = [None] * len(words)
        odd = []
        for i, w in enumerate(words):
            if self.letters.issuperset(w):  # one space at most, and that in front: a single word for the model
                out[i] = [t.id for t in self.model.tokenize(w.translate(self.bytes))]
            else:
                odd.append(i)
        for lo in range(0, len(odd), _AT_ONCE):
            some = odd[lo : lo + _AT_ONCE]
            for i, e in zip(some, self.full.encode_batch_fast([words[i] for i in some], add_special_tokens=False), strict=True):
                out[i] = e.ids
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 offsets between them."""
        if len(self.ids) > _MOST_IDS:
            self.forget()
        data, offsets = text_bytes(texts)
        start, end, _ = byte_runs(~_SPLITS[data], offsets)
        own = np.searchsorted(offsets, start, "right") - 1
        # A space directly before a word begins its unit; the white space before that is one unit, any other last character is one too.
        spaced = (start > offsets[own]) & (data[start - 1] == 0x20)
        blank, blank_end, _ = byte_runs(_SPLITS[data], offsets)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        last = blank_end[~edge[blank_end]] - 1
        cuts = np.zeros(len(data) + 1, bool)
        cuts[self._marks_behind(data, start, end)] = True
        cuts[start[~spaced]] = cuts[blank] = cuts[last] = cuts[offsets] = True
        odd = np.unique(np.searchsorted(offsets, _other_space(data), "right") - 1)
        for i in odd.tolist():  # other white space may join what is split here: such a text is one unit
            cuts[offsets[i] + 1 : offsets[i + 1]] = False
        cuts = np.flatnonzero(cuts)
        start, end = cuts[:-1], cuts[1:]
        first = np.searchsorted(start, offsets)
        different, sample, which = np.unique(run_hashes(data, start, end), return_index=True, return_inverse=True)
        at = self._places(different, sample, data, start, end)[which]
        size = self.first[at + 1] - self.first[at]
        total = np.concatenate([[0], np.cumsum(size)])
        take = np.arange(total[-1]) + np.repeat(self.first[at] - total[:-1], size)
        return self.ids[take], total[first]

    @staticmethod
    def _marks_behind(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where a word's last letter or digit is followed by nothing but marks."""
        cut = end.copy()
        left = np.arange(len(cut))
        while len(left := left[_MARK[data[cut[left] - 1]]]):
            cut[left] -= 1
            left = left[cut[left] > start[left]]
        cut = cut[(cut < end) & (cut > start)]
        last, lead = data[cut - 1], data[np.maximum(cut - 2, 0)]
        accented = (lead == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7)
        return cut[_ASCII_WORD[last] | accented]
