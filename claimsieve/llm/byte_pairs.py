"""Encodes texts with a byte-level byte-pair vocabulary, and decodes them again.

The vocabulary file lists tokens with their ranks. From it a sentencepiece BPE
model is written directly, without training: every byte of a token becomes one
character of its own, the token's score is its negative rank, and texts are not
normalised. Merging the best-scored pair first then means merging the pair of
lowest rank first. Texts are cut into pre-tokens by a pattern, and every
distinct pre-token is encoded once.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Contractions, words, numbers and other signs, each with a blank before it, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as the character _FIRST_CHARACTER + b, so no piece holds white space.
_FIRST_CHARACTER = 0x100
_TO_CHARACTERS = {byte: _FIRST_CHARACTER + byte for byte in range(256)}
_TO_BYTES = {character: byte for byte, character in _TO_CHARACTERS.items()}

_KNOWN_PRETOKENS = 1 << 17
_LONGEST_KNOWN = 64
# Longer texts are cut into segments of about this many characters, for bounded memory.
_SEGMENT = 1 << 20


def byte_characters(data: bytes) -> str:
    """One character for each byte."""
    return data.decode("latin-1").translate(_TO_CHARACTERS)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    return _varint(number << 3) + _varint(value)


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the places of the tokens in the list.

    The unknown piece that every model needs comes last. It never occurs in an
    encoded text if the tokens hold all 256 single bytes.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _field(1, byte_characters(token).encode()) + _field(2, -float(rank)) + _field(3, normal)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    # No character map, no blank put before the text, no blanks removed or replaced.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file, one ``base64 rank`` a line, in the order of their ranks.

    Ranks must run from 0 without gaps, and every single byte must be a token.
    """
    with open(path, encoding="ascii") as file:
        lines = [line.split() for line in file if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("the ranks of a vocabulary must run from 0 without gaps")
    tokens = [ranks[rank] for rank in range(len(ranks))]
    if not {bytes([byte]) for byte in range(256)} <= set(tokens):
        raise ValueError("a byte-level vocabulary must hold every single byte")
    return tokens


class BytePairEncoder:
    """Encodes single texts; made once in each Python worker."""

    def __init__(self, model: bytes, pattern: str):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pattern = regex.compile(pattern)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size() - 1)]
        # A pre-token that is a token as a whole stays whole, also where no row of merges leads to it.
        merged = self.model.encode(pieces, num_threads=1)
        self.whole = {piece: [i] for i, (piece, ids) in enumerate(zip(pieces, merged)) if ids != [i]}
        self.known: dict[str, bytes] = {}

    def _encode_pretokens(self, pretokens: list[str]) -> dict[str, bytes]:
        """The ids of each pre-token, as the bytes of 32-bit integers, which are quick to join."""
        written = [byte_characters(pretoken.encode()) for pretoken in pretokens]
        ids = self.model.encode(written, num_threads=1)
        return {p: array("i", self.whole.get(w, merged)).tobytes() for p, w, merged in zip(pretokens, written, ids)}

    def _segments(self, text: str) -> Iterator[str]:
        """The text in parts that end before white space, where no pre-token goes on."""
        start = 0
        while len(text) - start > _SEGMENT:
            cut = _WORD_END.search(text, start + _SEGMENT)
            if cut is None:
                break
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, text: str) -> np.ndarray:
        parts = []
        for segment in self._segments(text):
            pretokens = self.pattern.findall(segment)
            new = set(pretokens).difference(self.known)
            if new:
                if len(self.known) + len(new) > _KNOWN_PRETOKENS:
                    self.known, new = {}, set(pretokens)
                self.known |= self._encode_pretokens(sorted(new))
            parts.append(b"".join(map(self.known.__getitem__, pretokens)))
            for long in [pretoken for pretoken in new if len(pretoken) > _LONGEST_KNOWN]:
                del self.known[long]
        return np.frombuffer(b"".join(parts), np.int32)


_WORD_END = regex.compile(r"(?<=\S)\s")


@lru_cache(maxsize=2)
def _encoder(model: bytes, pattern: str) -> BytePairEncoder:
    return BytePairEncoder(model, pattern)


def encode_texts(text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of each text, as array<int>.

    Nothing in a text stands for a special token. A null or empty text has no
    ids. The vocabulary goes to every task, about a megabyte for 50,000 tokens.
    """
    model = sentencepiece_model(tokens)

    @arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        encoder = _encoder(model, pattern)
        rows = [encoder.encode(value.as_py() or "") for value in column]
        offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))

    return encode(text)


def decode_ids(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that arrays of token ids stand for; UTF-8 text if they came from one. Null arrays give no bytes."""
    token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
    sizes = np.array([len(token) for token in tokens])
    starts = np.cumsum(sizes) - sizes

    @arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        rows = []
        for value in column:
            row = value.values.to_numpy()
            size = sizes[row]
            ends = np.cumsum(size)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[row] - ends + size, size)
            rows.append(token_bytes[at].tobytes())
        return pa.array(rows, pa.binary())

    # Spark fuses a Python function with the one that makes its input, and then runs that one again for every
    # other use of its result. An expression of its own in between keeps them apart.
    return decode(F.coalesce(ids, F.array().cast("array<int>")))
