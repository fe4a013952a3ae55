"""Token ids of text columns, by a tokenizer file of the tokenizers library.

The tokenizers used here never join a visible character to white space after it,
nor a letter to a mark such as a full stop after it, other than an apostrophe. So
texts are cut there, and a task encodes each distinct piece once.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ticksift.llm import segments

END_ID = 1

# A task forgets the pieces it has encoded when there are more than this many.
KNOWN_PIECES = 1_000_000

# The library's results take some hundred bytes a piece, so they are made for so many at a time.
PIECES_AT_ONCE = 8192

# Letters that no tokenizer has to compose or split; a word of them can go straight to the vocabulary's merges.
LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0x180)])).translate({0xD7: None, 0xF7: None, 0x130: None})
PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")

# Byte-level vocabularies write each byte as a visible character.
BYTE_LETTERS = np.arange(256, dtype="<u4")
BYTE_LETTERS[[*range(33), *range(127, 161), 173]] = np.arange(256, 324)

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
MARK = np.isin(np.arange(256), np.frombuffer(b".,!?;:#$%&*", np.uint8))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def id_column(ids: np.ndarray, before: np.ndarray) -> pa.Array:
    """Each text's ids as little-endian 16-bit integers, the form in which tables hold them."""
    if ids.max(initial=0) >= 1 << 16:
        raise ValueError("the tokenizer must have at most 65,536 ids")
    return pa.Array.from_buffers(pa.large_binary(), len(before) - 1, [
        None, pa.py_buffer(2 * before), pa.py_buffer(ids.astype("<u2"))]).cast(pa.binary())


def ids_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of such a column and the number of ids before each text."""
    data, offsets = segments.text_bytes(column)
    return np.frombuffer(data.tobytes(), "<u2"), offsets // 2


def _merge_units(words: list[str], lower: bool) -> list[str]:
    """The words as byte-level vocabularies write them; in lower case, the space before a word goes."""
    joined = "\n".join(words)
    joined = joined.lower().replace(" ", "") if lower else joined
    units = BYTE_LETTERS[np.frombuffer(joined.encode(), np.uint8)].tobytes().decode("utf-32-le")
    return units.split(chr(BYTE_LETTERS[10]))


class Encoder:
    """Encodes text columns; strings of special tokens in a text are ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.lower = self._plain_form()
        self._forget()

    def _plain_form(self) -> bool | None:
        """Whether the tokenizer lowers plain words before it merges them; None if it does anything else to them."""
        if not all(token.special for token in self.tokenizer.get_added_tokens_decoder().values()):
            return None
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        words = [f" {LETTERS}", LETTERS]
        units = [[unit for unit, _ in split.pre_tokenize_str(normal.normalize_str(word) if normal else word)] if split else []
                 for word in words]
        return next((lower for lower in (False, True) if units == [[unit] for unit in _merge_units(words, lower)]), None)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.before = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _look_up(self, pieces: list[str]) -> np.ndarray:
        """The numbers of the pieces, after encoding those that are new."""
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        new = [piece for piece in pieces if piece not in self.known]
        words = [piece for piece in new if PLAIN_WORD.fullmatch(piece)] if self.lower is not None else []
        others = [piece for piece in new if not PLAIN_WORD.fullmatch(piece)] if words else new
        self.known.update(zip(chain(words, others), range(len(self.known), len(self.known) + len(new))))
        ids, sizes = [self.ids], []
        for at in range(0, len(words), PIECES_AT_ONCE):
            units = _merge_units(words[at:at + PIECES_AT_ONCE], self.lower)
            found = [[token.id for token in self.merges.tokenize(unit)] for unit in units]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        for at in range(0, len(others), PIECES_AT_ONCE):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(others[at:at + PIECES_AT_ONCE], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        self.ids = np.concatenate(ids)
        self.before = np.concatenate([self.before, self.before[-1] + np.cumsum(sizes, dtype=np.int64)])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array, end: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and the number of ids before each text."""
        data, offsets = segments.text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        if len(data) > 2:
            # Two-byte characters from U+00C0 on are visible; other ones may be white space.
            seen = (data > 32) & (data < 127)
            seen[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
            cut[1:-1] |= ((data[1:] == 32) | (data[1:] == 10)) & seen[:-1] | MARK[data[1:]] & LETTER[data[:-1]]
        bounds = np.flatnonzero(cut)
        parts = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                      [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        coded = parts.dictionary_encode()
        at = self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy(zero_copy_only=False)]
        sizes = np.diff(self.before)[at]
        flat = segments.gather(self.ids, self.before[at], sizes)
        inner = segments.running(sizes)[np.searchsorted(bounds, offsets)]
        before = inner + np.arange(len(inner))
        out = np.full(before[-1], end, np.uint32)
        own = np.ones(before[-1], bool)
        own[before[1:] - 1] = False
        out[own] = flat
        return out, before
