"""Find passages of benchmark items in documents by Wu-Manber search over words.

Every run of ``width`` consecutive words of an item is a test string.  A shift
table tells, for a pair of adjacent words, how far the search may jump without
missing a test string; where it may not jump, the pair selects a bucket of test
strings, which are compared with the document word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A-Z become a-z; every other ASCII character that is no digit or letter separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))


def folded_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters and digits; none for a missing text."""
    return text.translate(_FOLD).split() if text else []


class WindowSearch:
    """Test strings of one length with their shift table and suffix buckets."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[bytes, list[tuple[list[bytes], set[str]]]]] = {}

    def add(self, window: list[bytes], item: str | None) -> None:
        names = {item} - {None}
        bucket = self.buckets.setdefault(tuple(window[-self.block:]), {}).setdefault(window[0], [])
        for known, items in bucket:
            if known == window:
                items |= names
                return
        bucket.append((window, names))
        for end in range(self.block, self.length + 1):
            pair = tuple(window[end - self.block:end])
            self.shift[pair] = min(self.shift.get(pair, self.jump), self.length - end)

    def scan(self, words: list[bytes], hit: bytearray, items: set[str]) -> None:
        """Mark the words of each occurrence in ``hit`` and add its items."""
        length, jump, shift, at = self.length, self.jump, self.shift, self.length - 1
        two = self.block == 2
        while at < len(words):
            pair = (words[at - 1], words[at]) if two else (words[at],)
            step = shift.get(pair, jump)
            if step:
                at += step
                continue
            start = at - length + 1
            for window, names in self.buckets[pair].get(words[start], ()):
                if words[start:at + 1] == window:
                    hit[start:at + 1] = b"\x01" * length
                    items |= names
            at += 1


def test_strings(items: list[tuple[str | None, bytes | None]], width: int) -> list[WindowSearch]:
    """One search per length of test string: ``width``, or an item's own length if it is shorter."""
    by_length: dict[int, WindowSearch] = {}
    for name, text in items:
        words = folded_words(text)
        length = min(width, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            by_length.setdefault(length, WindowSearch(length)).add(words[start:start + length], name)
    return list(by_length.values())


def benchmark_passages(docs: DataFrame, items: DataFrame, width: int = 10, id_column: str = "doc_id",
                       text_column: str = "text", item_id_column: str = "item_id",
                       item_text_column: str = "text", block_bytes: int = 1 << 20) -> DataFrame:
    """One row per document id: id, ``n_words``, ``hit_words`` (positions) and ``items`` (ids as text).

    Items are searched in blocks of about ``block_bytes`` of text, each block in one
    pass over the documents, so what a task holds does not grow with the item table.
    A missing or empty text has no words; an item without an id still hits words but
    names nothing; rows that share a document id count as one document (hits together,
    words of the longest), and so do all rows without one.  No items: no hits.  Other columns are
    ignored.
    """
    own = docs.select(F.col(id_column), F.col(text_column).cast("string").cast("binary").alias("_text"))
    tests = items.select(F.col(item_id_column).cast("string").alias("item"),
                         F.col(item_text_column).cast("string").cast("binary").alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    schema = own.select(id_column, F.lit(0).cast("long").alias("n_words"),
                        F.array(F.lit(0)).alias("hit_words"), F.array(F.lit("")).alias("items")).schema

    def searcher(searches):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, hits, found = [], [], []
                for text in batch.column(1):
                    words = folded_words(text.as_py())
                    hit, names = bytearray(len(words)), set()
                    for s in searches:
                        s.scan(words, hit, names)
                    counts.append(len(words))
                    hits.append([i for i, h in enumerate(hit) if h] if names or any(hit) else [])
                    found.append(sorted(names))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                     pa.array(found, pa.list_(pa.string()))], names=schema.names)
        return search

    parts = []
    for k in range(blocks):
        block = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k) if blocks > 1 else tests
        searches = test_strings([tuple(r) for r in block.collect()], width)
        parts.append(own.mapInArrow(searcher(searches), schema))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    return found.groupBy(id_column).agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("hit_words"))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
