"""The columns that the corpus jobs add to what their operators find, against plain Python."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from test_personal_data import plain_spans
from tokenizers import Tokenizer

from hrstar.llm import jobs
from hrstar.llm.encoders import vocabulary_path
from hrstar.session import output_dir


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}


@pytest.fixture(scope="module")
def tokens(texts):
    encode = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json")).encode
    return {i: encode(text, add_special_tokens=False).ids for i, text in texts.items()}


def by_id(rows, texts):
    found = {r.doc_id: r for r in rows.collect()}
    assert found.keys() == texts.keys()
    return found


def test_pieces_name_their_tokens(spark, small_dir, tokens):
    seen = dict.fromkeys(tokens, 0)
    for r in sorted(jobs.packed_documents(spark, small_dir).collect(), key=lambda r: (r.doc_id, r.start)):
        ids = [*tokens[r.doc_id], 1]
        assert (r.start, r.doc_tokens) == (seen[r.doc_id], len(ids)) and r.offset + r.length <= 2048
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
        seen[r.doc_id] += r.length
    assert seen == {i: len(ids) + 1 for i, ids in tokens.items()}


def test_token_counts_come_from_the_cache_the_second_time(spark, small_dir, texts, tokens):
    cache = output_dir(spark, small_dir, "token-counts")
    sizes = []
    for _ in range(2):
        for i, r in by_id(jobs.document_token_counts(spark, small_dir), texts).items():
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[i].encode()), len(tokens[i]), len(tokens[i]) > 1024)
        sizes.append(spark.read.parquet(cache).count())
    assert sizes == [len(set(texts.values()))] * 2


def test_folds_and_predictions(spark, small_dir, texts):
    for i, r in by_id(jobs.toxicity_scores(spark, small_dir), texts).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    for i, r in by_id(jobs.document_languages(spark, small_dir), texts).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1


def test_digest_of_what_is_kept(spark, small_dir, texts):
    rows = by_id(jobs.repeated_passages(spark, small_dir), texts)
    whole = [i for i, r in rows.items() if not r.n_spans]
    assert 0 < len(whole) < len(rows)
    for i, r in rows.items():
        assert (r.kept_sha256 == hashlib.sha256(texts[i].encode()).hexdigest()) == (r.n_removed == 0) == (i in whole)


def test_digest_and_list_of_personal_data(spark, small_dir, texts):
    kinds = ("email", "ip", "card", "phone")
    for i, r in by_id(jobs.personal_data_spans(spark, small_dir), texts).items():
        base = [f"{kinds[k]}:{start}:{end}" for k, start, end in plain_spans(texts[i])]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(filter(None, r.spans.split(",")))
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(b.startswith(kind) for b in base) for kind in kinds]
