"""Token ids of texts by a trained tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cabmetrics.llm.units import Memory, encode_texts, word_and_marks


def byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves and others as letters from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


_BYTE_LETTERS = byte_letters()
_SPACE = chr(_BYTE_LETTERS[ord(" ")])
# Letters below this one have one way to be written, which normalising leaves as it is. (U+0130 becomes two characters.)
_AFTER_LATIN = "\u0250"


class UnitTokenizer:
    """Encodes whole texts without special tokens, remembering the units met lately."""

    def __init__(self, definition: bytes, remembered: int = 200_000):
        self._tokenizer = Tokenizer.from_str(definition.decode())
        self._tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        self._model = self._tokenizer.model
        self._memory = Memory(self._encode_unit, remembered)
        # A tokenizer that drops white space gives a space no id; its units need no space.
        self._drops_space = not self._tokenizer.encode(" ", add_special_tokens=False).ids

    def _encode_unit(self, text: str) -> bytes:
        word, marks = word_and_marks(text)
        if word and marks:
            return self._memory[word] + self._memory[marks]
        # One word of plain letters: all that normalising and splitting would leave to do.
        if word.isascii() and word:
            letters = word.lower() if self._drops_space else word.replace(" ", _SPACE)
        elif word and max(word) < _AFTER_LATIN and "\u0130" not in word:
            letters = (word.lower() if self._drops_space else word).encode().decode("latin-1").translate(_BYTE_LETTERS)
        else:
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, packed as little-endian unsigned 32-bit integers; none for a null text."""
        return encode_texts(texts, self._memory, drops_space=self._drops_space)


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> UnitTokenizer:
    return UnitTokenizer(definition)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file; its size does not grow with the corpus."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def shared_tokenizer(shared: Broadcast) -> UnitTokenizer:
    """The broadcast tokenizer, built once in each worker process."""
    return _tokenizer(shared.value)
