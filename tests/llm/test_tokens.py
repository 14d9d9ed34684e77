"""Token ids and decoded texts against the tokenizer library itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from copyproof.llm.tokens import ChunkTable, cuts_at_markers, decoded_text, tokenized


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts() -> list[str]:
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "▁", "the", "word", "é", "日本", "😀", "́", "ﬁ", "<s>", "</s>", "<0x0A>", "x" * 150, "1.5", " ", "\x00", "…"]
    return ["", " ", "  ", "▁", "a ", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(2000))]


def test_chunks_have_the_ids_of_whole_texts(path):
    model, texts = SentencePieceProcessor(model_file=path), made_up_texts()
    assert cuts_at_markers(model)
    with open(path, "rb") as file:
        table = ChunkTable(file.read(), most=50)
    for at in range(0, len(texts), 100):
        table.separate = at < 1800
        counts, ids = table.encode(texts[at:at + 100])
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == model.encode(texts[at:at + 100])


def test_rows_keep_their_columns(spark, path):
    model, texts = SentencePieceProcessor(model_file=path), [*made_up_texts()[:300], "long text, " * 50_000, None]
    table = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "id long, text string, ids string").repartition(3)
    got = tokenized(table, path).withColumn("decoded", decoded_text(F.col("ids"), path)).orderBy("id").collect()
    expected = [model.encode(t or "") for t in texts]
    assert [r["ids"] for r in got] == expected and [r["text"] for r in got] == texts
    assert [r["decoded"] for r in got] == [model.decode(i) if i else "" for i in expected]
    both = tokenized(table, path, decoded_column="text").orderBy("id").collect()
    assert [r["ids"] for r in both] == expected and [r["text"] for r in both] == [r["decoded"] for r in got]
    assert tokenized(table.limit(0)).count() == 0
    assert [r[0] for r in spark.createDataFrame([(None,), ([],)], "ids array<int>").select(decoded_text(F.col("ids"))).collect()] == ["", ""]
