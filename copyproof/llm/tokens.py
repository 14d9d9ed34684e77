"""Token ids of texts by a SentencePiece model, and texts from token ids.

Where no piece of a model reaches from one word into the next, a text can be cut before
each run of white-space markers, and each chunk has the same pieces wherever it stands.
Every task keeps a table of the distinct chunks it has met: a chunk is segmented once, and
the ids of a text are put together from the table by position.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
_CHUNK = re.compile(f"{MARK}+[^{MARK}]*")


def cuts_at_markers(model: SentencePieceProcessor) -> bool:
    """True if words can be segmented on their own: each starts with a marker, and no piece holds one after other characters."""
    crossing = re.compile(f"[^{MARK}]{MARK}")
    return (model.normalize("a  b ") == f"{MARK}a{MARK}{MARK}b{MARK}"
            and not any(crossing.search(model.id_to_piece(i)) for i in range(model.get_piece_size())))


class ChunkTable:
    """Ids of the chunks met so far; it starts anew when it holds over ``most`` chunks.

    ``place`` numbers the chunks; those of chunk ``i`` are ``ids[starts[i]:starts[i + 1]]``.
    """

    def __init__(self, model: bytes, most: int = 300_000):
        self.model = SentencePieceProcessor(model_proto=model)
        self.separate = cuts_at_markers(self.model)
        self.most = most
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.starts, self.ids = array("q", [0]), array("i")

    def _add(self, chunks: list[str]) -> None:
        """The model puts a marker before every text, so a chunk goes in without its first one."""
        found = self.model.encode([c[1:].replace(MARK, " ") for c in chunks], num_threads=1)
        if MARK in chunks:  # An empty text would have no marker.
            found[chunks.index(MARK)] = self.model.encode("a ")[len(self.model.encode("a")):]
        self.place.update(zip(chunks, range(len(self.place), len(self.place) + len(chunks))))
        self.ids.extend(chain.from_iterable(found))
        self.starts.extend(accumulate(map(len, found[1:]), initial=self.starts[-1] + len(found[0])))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, and all ids in order, as the model itself gives them."""
        if not self.separate:
            found = self.model.encode(texts, num_threads=1)
            return np.array([len(x) for x in found], np.int64), np.fromiter(chain.from_iterable(found), np.int32)
        cut = [_CHUNK.findall(self.model.normalize(t)) for t in texts]
        if len(self.place) > self.most:
            self._clear()
        if new := [c for c in set(chain.from_iterable(cut)) if c not in self.place]:
            self._add(new)
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(cut)), np.int64)
        starts = np.array(self.starts)
        first, sizes = starts[at], starts[at + 1] - starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.array(self.ids, np.int32)[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)]
        return np.diff(ends[np.concatenate([[0], np.cumsum([len(c) for c in cut])]).astype(int)]), ids


def _runs(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive rows of about ``most`` bytes together."""
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        held += size
        if held >= most or i == len(sizes) - 1:
            yield slice(start, i + 1)
            start, held = i + 1, 0


def _model_bytes(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _encoded(table: ChunkTable, column: pa.Array) -> pa.Array:
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    found = [table.encode([x or "" for x in column[run].to_pylist()]) for run in _runs(sizes, 2 << 20)]
    counts = np.concatenate([[0], *(c for c, _ in found)])
    ids = np.concatenate([np.empty(0, np.int32), *(i for _, i in found)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(ids))


def _decoded(model: SentencePieceProcessor, column: pa.Array) -> pa.Array:
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return pa.array((model.decode(values[a:b].tolist()) if b > a else "" for a, b in zip(ends, ends[1:])), pa.string())


def decoded_text(ids: Column, model_path: str | None = None) -> Column:
    """The text that the model gives for each list of ids; empty for a missing or empty list."""
    model = _model_bytes(model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for column in batches:
            yield _decoded(processor, column)

    return F.arrow_udf(decode, "string")(ids)


def tokenized(docs: DataFrame, model_path: str | None = None, text_column: str = "text", ids_column: str = "ids",
              decoded_column: str | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with the ids of its whole texts, without begin and end ids, in ``ids_column``.

    A missing text has no ids, like an empty one.  ``decoded_column``, if named, holds what
    the model decodes from the ids, to see what a training run will see.  Columns of these
    names are replaced.  ``model_path`` is a SentencePiece model that the driver can read
    (it is sent to the tasks); by default ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    model = _model_bytes(model_path)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = ChunkTable(model)
        for column in batches:
            ids = _encoded(table, column)
            texts = _decoded(table.model, ids) if decoded_column else pa.nulls(len(ids), pa.string())
            yield pa.StructArray.from_arrays([ids, texts], ["ids", "text"])

    coded = F.arrow_udf(encode, "struct<ids: array<int>, text: string>")(F.col(text_column).cast("string"))
    rows = docs.select("*", coded.alias("_coded")).withColumn(ids_column, F.col("_coded.ids"))
    return (rows.withColumn(decoded_column, F.col("_coded.text")) if decoded_column else rows).drop("_coded")
