"""Token ids of texts, with each distinct word of a batch encoded once.

Byte-level encoding never merges across the start of a word, and a single space
belongs to the word after it.  So a text's ids are those of its words in a row,
and a word that occurs often needs encoding only once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_OF_DOCUMENT = 2
# Text in bytes that is encoded at once, about; this bounds the memory of a task.
SLICE_BYTES = 8_000_000
# Where white space follows a space, the words' borders depend on what is around them.
_UNSAFE = r"\s[\s\x{1c}-\x{1f}\x{85}\p{Z}]|[\s\x{1c}-\x{1f}\x{85}\p{Z}] "

# Byte-level vocabularies write printable bytes as themselves and the others as letters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_BYTE_LETTERS[32])


def vocabulary_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer's file; the folder defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in parts of about SLICE_BYTES of text; a longer text is a part of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
    number = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = [0, *np.flatnonzero(np.diff(number)) + 1, len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(starts, starts[1:], strict=False) if b > a)


class TextEncoder:
    """Encodes batches of texts; holds the vocabulary as text until it is first used."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self._tokenizer: Tokenizer | None = None

    def __getstate__(self):
        return {"vocabulary": self.vocabulary, "_tokenizer": None}

    def n_ids(self) -> int:
        """How many ids the vocabulary has."""
        self._encode([])
        return self._tokenizer.get_vocab_size()

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        if self._tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
            self._tokenizer = Tokenizer.from_str(self.vocabulary)
        ids, sizes = [], []
        for i in range(0, len(texts), 10_000):
            for one in self._tokenizer.encode_batch(texts[i:i + 10_000], add_special_tokens=False):
                ids.append(np.array(one.ids, dtype=np.uint32))
                sizes.append(len(ids[-1]))
        return np.concatenate([*ids, np.empty(0, np.uint32)]), np.array(sizes, dtype=np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that follow a space, in a row, and how many each has.

        Letters are one piece for the vocabulary's merges and so are the marks
        behind them, which saves splitting such words; others are encoded as
        small texts.
        """
        self._encode([])
        merge = self._tokenizer.model.tokenize
        pieces: dict[str, list[int]] = {"": []}

        def merged(piece: str) -> list[int]:
            if piece.isascii():
                letters = piece.replace(" ", _SPACE)
            else:
                letters = piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
            pieces[piece] = found = [token.id for token in merge(letters)]
            return found

        ids, others = [], []
        for i, word in enumerate(words):
            letters = word.rstrip(punctuation)
            if word and (not letters or letters.isalpha()):
                marks = word[len(letters):]
                if not letters:
                    letters, marks = marks, ""
                found = pieces.get(first := f" {letters}") or merged(first)
                ids.append(found + (pieces.get(marks) or merged(marks)) if marks else found)
            else:
                ids.append([])
                others.append(i)
        rest, sizes = self._encode([f" {words[i]}" for i in others])
        for i, stop, size in zip(others, np.cumsum(sizes), sizes, strict=True):
            ids[i] = rest[stop - size:stop].tolist()
        return (np.fromiter(chain.from_iterable(ids), np.uint32),
                np.fromiter(map(len, ids), np.int64, len(ids)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each ended by END_OF_DOCUMENT, and each text's end.

        A null text is empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        unsafe = np.asarray(pc.or_(pc.match_substring_regex(texts, _UNSAFE),
                                   pc.match_substring(texts, "<|endoftext|>")))
        words = pc.split_pattern(pc.if_else(pa.array(unsafe), "", texts), " ")
        offsets = np.asarray(words.offsets) - words.offsets[0].as_py()
        starts, ends = offsets[:-1], offsets[1:]
        distinct = pc.dictionary_encode(words.flatten())
        codes = np.asarray(distinct.indices).astype(np.int64)
        # A text's first word has no space before it; whole texts stand where words can't be split.
        first = pc.dictionary_encode(pc.if_else(pa.array(unsafe), texts, pc.list_element(words, 0)))
        codes[starts] = len(distinct.dictionary) + np.asarray(first.indices)
        words, texts = (self._encode_words(distinct.dictionary.to_pylist()),
                        self._encode(first.dictionary.to_pylist()))
        ids, sizes = (np.concatenate(both) for both in zip(words, texts, strict=True))
        at = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        lengths[ends - 1] += 1
        stops = np.cumsum(lengths)
        take = np.arange(stops[-1] if len(stops) else 0) + np.repeat(at[codes] - stops + lengths, lengths)
        take[stops[ends - 1] - 1] = 0
        out = ids[take] if len(ids) else np.zeros(len(take), np.uint32)
        out[stops[ends - 1] - 1] = END_OF_DOCUMENT
        return out, stops[ends - 1]

