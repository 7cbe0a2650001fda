"""Texts as piece ids of a merge-type sentencepiece vocabulary, and back.

A text starts as single characters.  An agenda of adjacent pairs, ordered by the
score of the piece they make and then by place, says which pair merges next, until
no pair makes a piece.  Pieces never reach over the start of a blank-led word, so
every distinct word of a batch is merged once: short words together in numpy, one
merge of each per step, long ones with a heap.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.llm.words import lookup

MODEL_FILE = "piece_bpe_32k.model"
# Words of more characters are merged one by one.
SHORT = 64
# Texts are handled in parts of about this many characters, and a task remembers
# the pieces of up to this many words.
PART_CHARS = 1 << 22
REMEMBERED = 500_000

_BLANK = "▁"
_NONE = np.iinfo(np.int32).max
_PAD = -1


def default_model() -> str:
    """Path of the standard vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _parts(texts: pa.Array) -> Iterator[list[str]]:
    part, chars = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        chars += len(part[-1])
        if chars > PART_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


class Pieces:
    """A merge-type vocabulary.  Characters that are no pieces become byte pieces or the unknown piece."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()

    def __reduce__(self):
        return _opened, (type(self), self.model)

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _ids(self) -> dict[str, int]:
        """Ids of the pieces that merges can make."""
        own = self.library
        special = (own.is_control, own.is_unknown, own.is_byte, own.is_unused)
        return {own.id_to_piece(i): i for i in range(own.get_piece_size()) if not any(kind(i) for kind in special)}

    @cached_property
    def _characters(self) -> tuple[np.ndarray, int, int]:
        """A symbol for every character of a piece, by code point, and the numbers of symbols and of pieces.

        A symbol is the id of a piece; characters that only occur inside pieces
        have numbers beyond the ids.  Other characters have -2 less their code point.
        """
        size = self.library.get_piece_size()
        inside = sorted({c for piece in self._ids for c in piece} - self._ids.keys())
        symbols = -2 - np.arange(0x110000, dtype=np.int64)
        for piece, i in self._ids.items():
            if len(piece) == 1:
                symbols[ord(piece)] = i
        for i, character in enumerate(inside, size):
            symbols[ord(character)] = i
        return symbols, size + len(inside), size

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of symbols that make a piece, in order, with the piece's rank (best score first) and id."""
        symbols, count, _ = self._characters
        of = {chr(code): int(symbols[code]) for code in np.flatnonzero(symbols >= 0)} | self._ids
        _, ranks = np.unique([-self.library.get_score(i) for i in self._ids.values()], return_inverse=True)
        found = [
            (of[piece[:cut]] * count + of[piece[cut:]], rank, i)
            for (piece, i), rank in zip(self._ids.items(), ranks.tolist())
            for cut in range(1, len(piece))
            if piece[:cut] in of and piece[cut:] in of
        ]
        keys, ranks, ids = np.array(sorted(found), np.int64).reshape(-1, 3).T
        return np.ascontiguousarray(keys), ranks.astype(np.int32), ids

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        keys, ranks, ids = (values.tolist() for values in self._pairs)
        return dict(zip(keys, zip(ranks, ids)))

    @cached_property
    def _words(self) -> re.Pattern:
        """Parts of a text that no piece connects."""
        crossing = any(_BLANK in piece.lstrip(_BLANK) for piece in self._ids)
        return re.compile("(?s).+" if crossing else f"{_BLANK}+[^{_BLANK}]*|[^{_BLANK}]+")

    def _found(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the pieces that pairs of symbols make; no piece has the last rank."""
        keys, ranks, ids = self._pairs
        at, known = lookup(keys, np.where((left >= 0) & (right >= 0), left * self._characters[1] + right, -1))
        return np.where(known, ranks[at], _NONE), ids[at]

    def _merged_together(self, symbols: np.ndarray) -> np.ndarray:
        """Final symbols of padded rows.  Every step merges the first pair of each row's agenda."""
        done = np.full_like(symbols, _PAD)
        ranks, _ = self._found(symbols[:, :-1], symbols[:, 1:])
        rows = np.arange(len(symbols))
        while ranks.shape[1]:
            first = ranks.argmin(axis=1)
            live = ranks[np.arange(len(rows)), first] < _NONE
            done[rows[~live], : symbols.shape[1]] = symbols[~live]
            rows, symbols, ranks, first = rows[live], symbols[live], ranks[live], first[live]
            if not len(rows):
                return done
            each = np.arange(len(rows))
            symbols[each, first] = self._found(symbols[each, first], symbols[each, first + 1])[1]
            kept = np.ones(symbols.shape, bool)
            kept[each, first + 1] = False
            symbols = symbols[kept].reshape(len(rows), -1)
            ranks = ranks[kept[:, 1:]].reshape(len(rows), -1)
            for place in (first - 1, first):
                near = np.flatnonzero((place >= 0) & (place < ranks.shape[1]))
                at = place[near]
                ranks[near, at] = self._found(symbols[near, at], symbols[near, at + 1])[0]
        done[rows, : symbols.shape[1]] = symbols
        return done

    def _merged_alone(self, symbols: list[int]) -> list[int]:
        """Final symbols of one long word, by a heap of pairs."""
        count, size, merges = self._characters[1], len(symbols), self._merges
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def propose(at: int, then: int) -> None:
            if at >= 0 and then < size and symbols[at] >= 0 and symbols[then] >= 0:
                made = merges.get(symbols[at] * count + symbols[then])
                if made:
                    heapq.heappush(agenda, (made[0], at, symbols[at], symbols[then], made[1]))

        for at in range(size - 1):
            propose(at, at + 1)
        while agenda:
            _, at, left, right, made = heapq.heappop(agenda)
            then = after[at]
            if symbols[at] != left or then >= size or symbols[then] != right:
                continue
            symbols[at], symbols[then] = made, _PAD
            after[at] = after[then]
            if after[at] < size:
                before[after[at]] = at
            propose(before[at], at)
            propose(at, after[at])
        return [symbol for symbol in symbols if symbol != _PAD]

    @cached_property
    def _bytes(self) -> list[int]:
        """Ids of the byte pieces, the unknown id where the vocabulary has none."""
        return [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    def _spelled(self, symbols: list[int]) -> list[int]:
        """Ids of final symbols, with bytes for characters that are no pieces."""
        size, unknown, ids = self._characters[2], self.library.unk_id(), []
        for symbol in symbols:
            if 0 <= symbol < size:
                ids.append(symbol)
                continue
            character = chr(-2 - symbol) if symbol < 0 else chr(int(np.flatnonzero(self._characters[0] == symbol)[0]))
            spelled = [self._bytes[byte] for byte in character.encode()]
            ids += [unknown] if unknown in spelled else spelled
        return ids

    def _word_ids(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Every word with its ids as 32-bit numbers."""
        words = sorted(words, key=len)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._characters[0][np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        ends = np.cumsum(lengths)
        size = self._characters[2]
        first = 0
        for width in (4, 8, 12, 16, 24, 32, SHORT):
            last = int(np.searchsorted(lengths, width, "right"))
            if first == last:
                continue
            table = np.full((last - first, width), _PAD)
            table[np.arange(width) < lengths[first:last, None]] = symbols[ends[first] - lengths[first] : ends[last - 1]]
            table = self._merged_together(table)
            filled = table != _PAD
            odd = ((table < _PAD) | (table >= size)).any(axis=1)
            packed = table[filled].astype(np.int32).tobytes()
            stops = (4 * np.cumsum(filled.sum(axis=1))).tolist()
            start = 0
            for word, stop in zip(words[first:last], stops):
                yield word, packed[start:stop]
                start = stop
            for i in np.flatnonzero(odd).tolist():
                yield words[first + i], np.array(self._spelled(table[i, filled[i]].tolist()), np.int32).tobytes()
            first = last
        for i in range(first, len(words)):
            merged = self._merged_alone(symbols[ends[i] - lengths[i] : ends[i]].tolist())
            yield words[i], np.array(self._spelled(merged), np.int32).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of every text with the end id; a null text has the end id alone."""
        known: dict[str, bytes] = {}
        end = np.array([self.library.eos_id()], np.int32).tobytes()
        rows = []
        for part in _parts(texts):
            split = [self._words.findall(text) for text in self.library.normalize(part)]
            new = set().union(*split) - known.keys()
            if len(known) + len(new) > REMEMBERED:
                known, new = {}, set().union(*split)
            known.update(self._word_ids(list(new)))
            rows += [b"".join(map(known.__getitem__, words)) + end for words in split]
        offsets = np.cumsum([0, *(len(row) // 4 for row in rows)])
        ids = pa.array(np.frombuffer(b"".join(rows), np.int32))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    @cached_property
    def _surfaces(self) -> list[bytes]:
        """The bytes that each id stands for in a text."""
        own, out = self.library, []
        for i in range(own.get_piece_size()):
            piece = own.id_to_piece(i)
            if own.is_byte(i):
                out.append(bytes([int(piece[3:5], 16)]))
            elif own.is_control(i):
                out.append(b"")
            else:
                out.append((own.decode([i]) if own.is_unknown(i) else piece.replace(_BLANK, " ")).encode())
        return out

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids, without the blank that encoding puts before it.

        Control ids may stand before and after the other ids, not among them.
        """
        surfaces, texts = self._surfaces, []
        blank_led = {i for i, piece in enumerate(surfaces) if piece[:1] == b" " and not self.library.is_unknown(i)}
        for row in ids:
            row = np.asarray(row.values).tolist() if row.is_valid else []
            text = b"".join(map(surfaces.__getitem__, row))
            shown = next((i for i in row if surfaces[i]), None)
            text = text[1:] if shown in blank_led else text
            try:
                texts.append(text.decode())
            except UnicodeDecodeError:
                texts.append(_mended(text))
        return pa.array(texts, pa.string())


def _opened(kind: type[Pieces], model: bytes) -> Pieces:
    pieces = object.__new__(kind)
    pieces.model = model
    return pieces


def _mended(text: bytes) -> str:
    """Decoded bytes with one replacement character for each byte that is part of no character."""
    return "".join(
        "�" if "\udc80" <= character <= "\udcff" else character for character in text.decode(errors="surrogateescape")
    )


def encoded(text: str | Column, pieces: Pieces) -> Column:
    """Ids of a text column, ended by the end id; a null text has the end id alone."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pieces.encode(texts)

    return encode(text)


def decoded(ids: str | Column, pieces: Pieces) -> Column:
    """Texts of a column of id lists; null is an empty list."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pieces.decode(rows)

    return decode(ids)


def round_trip(text: str | Column, pieces: Pieces) -> Column:
    """A struct of the ``ids`` of a text column, as by ``encoded``, and the text ``decoded`` from them."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = pieces.encode(texts)
        return pa.StructArray.from_arrays([ids, pieces.decode(ids)], ["ids", "decoded"])

    return both(text)


def departures(text: str | Column, pieces: Pieces) -> Column:
    """Whether the ids or the decoded text of a text column depart from those of the sentencepiece library."""

    @F.arrow_udf("boolean")
    def depart(texts: pa.Array) -> pa.Array:
        ids = pieces.encode(texts)
        own = pieces.library.encode([text or "" for text in texts.to_pylist()], add_eos=True, num_threads=1)
        back = pieces.library.decode(own)
        return pa.array([a != b or c != d for a, b, c, d in zip(ids.to_pylist(), own, pieces.decode(ids).to_pylist(), back)])

    return depart(text)
