"""Encode and decode text with a word-piece BPE model, one distinct chunk at a time.

Texts are cut where a rolling hash of their last characters says so, hence a passage
that documents share is cut alike in all of them, and its chunks are encoded once.
A cut may divide a word, or a special token, an accented letter or a run of signs.
So the joins are encoded again, over ever more of both sides until they reach white
space.  There the ids agree with those of the whole text, whatever surrounds it: no
word, special token or normalised character of these models goes across white space.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column

from chainline.llm.workers import vectorised

#: Characters that the rolling hash looks back on, a power of two.
HASH_CHARS = 16
#: One character in two to this power ends a chunk.
CHUNK_BITS = 7
_FACTOR = 0x9E3779B1

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A chunk's first word, what lies between it and the last one, and the last one.
_ENDS = re.compile(r"([^\x20\x09-\x0D]*)(?:(.*[\x20\x09-\x0D])([^\x20\x09-\x0D]*))?", re.DOTALL)

#: Characters that a worker remembers, in chunks and words, before it starts new tables.
TABLE_CHARS = 50_000_000
#: Characters that are encoded together; bounds a worker's memory.
BLOCK_CHARS = 2_000_000

TOKENS_TYPE = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def chunks(text: str) -> list[str]:
    """The text's chunks in order; none for an empty text."""
    if not text:
        return []
    rolling = np.frombuffer(text.encode("utf-32-le"), dtype="<u4") * np.uint32(_FACTOR)
    span, factor = 1, _FACTOR
    while span < HASH_CHARS:  # the hash of twice as many characters is made of two hashes
        wider = rolling.copy()
        wider[span:] += rolling[:-span] * np.uint32(factor)
        rolling, span, factor = wider, 2 * span, factor * factor % 2**32
    ends = (np.flatnonzero(rolling < 2 ** (32 - CHUNK_BITS)) + 1).tolist()
    return [text[start:end] for start, end in zip([0, *ends], [*ends, len(text)]) if start < end]


class ChunkTable:
    """Ids of whole texts, put together from those of distinct chunks and joins."""

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task for each core
        from tokenizers import Tokenizer
        self.model = Tokenizer.from_str(model)
        self.model.no_truncation()
        self.model.no_padding()
        if self._ids(["a b"]) != [b"".join(self._ids(["a", " b"]))]:
            raise ValueError("the model doesn't encode words apart from each other")
        self._start()

    def _start(self) -> None:
        self.inner: dict[str, tuple[str, bytes, str] | None] = {}
        self.words: dict[str, bytes] = {"": b""}
        self.size = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        block, size = [], 0
        for text in texts:
            block.append(chunks(text))
            size += len(text)
            if size >= BLOCK_CHARS:
                yield from self._encode(block)
                block, size = [], 0
        yield from self._encode(block)

    def _encode(self, block: list[list[str]]) -> Iterator[np.ndarray]:
        if self.size > TABLE_CHARS:
            self._start()
        self._add_chunks(list(set().union(*block).difference(self.inner)))
        parts = [self._parts(text) for text in block]
        self._add_words({join for text in parts for join in text[::2]})
        for text in parts:
            text[::2] = map(self.words.__getitem__, text[::2])
            yield np.frombuffer(b"".join(text), dtype="<u4")

    def _add_chunks(self, new: list[str]) -> None:
        """Encode what each chunk holds between its first and last white space."""
        ends = [_ENDS.fullmatch(chunk).groups() for chunk in new]
        inner = [WORD.findall(middle or "") for _, middle, _ in ends]
        self._add_words(set().union(*inner))
        for chunk, (first, middle, last), words in zip(new, ends, inner):
            self.inner[chunk] = None if middle is None else (first, b"".join(map(self.words.__getitem__, words)), last)
        self.size += sum(map(len, new))

    def _add_words(self, words: set[str]) -> None:
        new = list(words.difference(self.words))
        self.words.update(zip(new, self._ids(new)))
        self.size += sum(map(len, new))

    def _parts(self, text: list[str]) -> list[str | bytes]:
        """What the ids of a text consist of: joins still to be encoded, and between them ids."""
        parts, join = [], ""
        for chunk in text:
            inner = self.inner[chunk]
            if inner is None:  # no white space yet: the join goes on
                join += chunk
            else:
                first, ids, last = inner
                parts += (join + first, ids)
                join = last
        return [*parts, join]

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def chunk_table(model: str) -> ChunkTable:
    return ChunkTable(model)


def read_model(path: str | None = None) -> str:
    """The model file's text; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_ids(text: Column, model: str) -> Column:
    """The ids of each text as an array; a null text counts as empty and has none."""
    def ids(texts: pd.Series) -> pd.Series:
        encoded = chunk_table(model).encode(text or "" for text in texts)
        return pd.Series([row.astype("int32") for row in encoded], dtype=object)

    return vectorised(ids, "array<int>")(text)


def decoded_text(ids: Column, model: str) -> Column:
    """The text that an array of ids stands for; null for a null array."""
    def decoded(rows: pd.Series) -> pd.Series:
        table = chunk_table(model)
        return pd.Series([None if row is None else table.decode(row) for row in rows], dtype=object)

    return vectorised(decoded, "string")(ids)


def round_trip_digest(text: Column, model: str) -> Column:
    """Encode and decode each text, null as empty, and keep the number of ids and both digests."""
    def digests(texts: pd.Series) -> pd.DataFrame:
        table = chunk_table(model)
        rows = [(len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(table.decode(ids).encode()).hexdigest())
                for ids in table.encode(text or "" for text in texts)]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return vectorised(digests, TOKENS_TYPE)(text)
