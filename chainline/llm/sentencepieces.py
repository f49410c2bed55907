"""Encode and decode text with a SentencePiece model, one distinct marked word at a time.

In models whose pieces never continue across a white-space marker, a text's ids
are the ids of its marked words (a run of markers and the characters up to the
next one) in order.  Natural text repeats its words, so each distinct one is
segmented once and looked up afterwards.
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
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from chainline.llm.workers import find_package, vectorised

MARKER = "▁"
_MARKED_WORD = re.compile(r" +[^ ]*")

#: Distinct words that a worker remembers before it starts a new table.
TABLE_WORDS = 500_000

TOKENS_TYPE = "n_tokens long, ids_sha256 string, decoded_sha256 string"


#: Characters that are segmented together; bounds a worker's memory.
BLOCK_CHARS = 4_000_000
#: Texts whose ids are handed on together.
BATCH_TEXTS = 200


def marked_words(text: str) -> list[str]:
    """The marked words of a text in order, each without its first marker.

    The library marks the start of a text, so the first word is like the others.
    """
    if not text:
        return []
    text = text.replace(MARKER, " ")
    if "  " in text or text[0] == " ":
        return [word[1:] for word in _MARKED_WORD.findall(" " + text)]
    return text.split(" ")


class ChunkTable:
    """Ids of whole texts, put together from the ids of their distinct marked words."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("the model has pieces that cross white space; its words can't be encoded apart")
        if self.model.encode("a b") != self.model.encode("a") + self.model.encode("b"):
            raise ValueError("the model doesn't mark the first word as it marks the others")
        self.begin = array("I", [self.model.bos_id()]).tobytes()
        self.end = array("I", [self.model.eos_id()]).tobytes()
        self._start()

    def _start(self) -> None:
        # the library encodes an empty text as nothing, but a marker can stand alone
        self.ids = {"": array("I", [self.model.piece_to_id(MARKER)]).tobytes()}

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers, begin and end ids included."""
        block, size = [], 0
        for text in texts:
            block.append(marked_words(text))
            size += len(text)
            if size >= BLOCK_CHARS:
                yield from self._encode(block)
                block, size = [], 0
        yield from self._encode(block)

    def _encode(self, block: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.ids) > TABLE_WORDS:
            self._start()
        new = list(set().union(*block).difference(self.ids))
        for word, ids in zip(new, self.model.encode(new, num_threads=1)):
            self.ids[word] = array("I", ids).tobytes()
        for words in block:
            yield np.frombuffer(b"".join([self.begin, *map(self.ids.__getitem__, words), self.end]), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


@lru_cache(maxsize=2)
def chunk_table(model: bytes) -> ChunkTable:
    return ChunkTable(model)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def token_ids(text: Column, model: bytes) -> Column:
    """The ids of each text as an array, begin and end ids included; a null text counts as empty."""
    def ids(texts: pd.Series) -> pd.Series:
        encoded = chunk_table(model).encode(text or "" for text in texts)
        return pd.Series([row.astype("int32") for row in encoded], dtype=object)

    return vectorised(ids, "array<int>")(text)


def decoded_text(ids: Column, model: bytes) -> Column:
    """The text that an array of ids stands for; null for a null array."""
    def decoded(rows: pd.Series) -> pd.Series:
        table = chunk_table(model)
        return pd.Series([None if row is None else table.decode(row) for row in rows], dtype=object)

    return vectorised(decoded, "string")(ids)


def encoded_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """``documents`` with ``ids`` and ``decodes_back`` in place of ``text`` and of columns with these names.

    ``decodes_back`` says whether the ids stand for exactly the same text; a null text
    counts as empty.  A worker hands ids on after a few texts, however large its batch.
    """
    results = ("ids", "decodes_back")
    rest = [field for field in documents.schema if field.name not in ("text", *results)]
    schema = StructType([*rest, StructField(results[0], ArrayType(IntegerType())), StructField(results[1], BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_table(model)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = [row.astype("int32") for row in table.encode(texts)]
                same = [table.decode(row) == text for row, text in zip(ids, texts)]
                yield pa.record_batch([*(part.column(field.name) for field in rest), pa.array(ids, pa.list_(pa.int32())), pa.array(same)],
                                      names=schema.names)

    find_package()
    return documents.select(*(field.name for field in rest), "text").mapInArrow(encode, schema)


def round_trip_digest(text: Column, model: bytes) -> Column:
    """Encode and decode each text in one pass and keep the number of ids and both digests."""
    def digests(texts: pd.Series) -> pd.DataFrame:
        table = chunk_table(model)
        rows = []
        for ids in table.encode(text or "" for text in texts):
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                         hashlib.sha256(table.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return vectorised(digests, TOKENS_TYPE)(text)
