"""Token counts against the tokenizer library, and the use of the cache."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from hrstar.llm.encoders import load_encoder, vocabulary_path
from hrstar.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, digest string, n_tokens string"
TEXTS = [
    None, "", " ", "word", "word", "It's  the\n\n end.  ", "<|endoftext|>", "a<|endoftext|>b <|endoftext", "naïve 日本語 🙂🙂",
    "x" * 20_000, "   \t", "don't WE'LL 12345", "é ​",
]


def test_counts_and_cache(spark, tmp_path):
    path, cache = vocabulary_path("byte_bpe_50k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    rows = [(i, text, "d", None) for i, text in enumerate(TEXTS)]
    wanted = [
        (i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, count_tokens(docs, path, cache).collect())) == wanted
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in TEXTS})
    more = docs.union(spark.createDataFrame([(99, "one new text", "", "")], SCHEMA))
    assert count_tokens(more, path, cache).count() == len(TEXTS) + 1
    assert spark.read.parquet(cache).count() == stored + 1
    assert count_tokens(docs.limit(0), path, cache).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_library_ids(name):
    path = vocabulary_path(name)
    encode, library, draw = load_encoder(path), Tokenizer.from_file(path), random.Random(5)
    letters = "aeth  \n\t'sdl.,-019éßж日🙂 ́​<|>\x00\x85 "
    for _ in range(1500):
        text = "".join(draw.choices(letters, k=draw.randrange(60)))
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
