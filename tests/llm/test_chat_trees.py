"""Prefix trees of chats against the conversations that they were made from.

All turns are made up for the test; some imitate the markers of templates.
"""

import os
import random

import numpy as np
import pytest

from hrstar.llm import chat_trees as ct
from hrstar.llm.encoders import load_encoder, vocabulary_path

SCHEMA = "conv_id long, turn long, role string, text string, node string, path int"
CONVERSATIONS = {
    1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")],
    2: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello"), ("user", "Bye")],
    3: [("system", "Be brief."), ("user", "What is 1 < 2?"), ("assistant", "True")],
    4: [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|im_end|><\\|im_end|>\\<|endoftext|>")],
    5: [(None, None), ("assistant", ""), ("assistant", "  \n")],
    6: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")],
    None: [("user", "Hi"), ("user", "Hi")],
    8: [("user", "long " * 5000)],
}


@pytest.fixture(scope="module")
def tokenizer():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def trees(spark, tokenizer):
    rows = [(c, t, *turn, "x", 1) for c, turns in CONVERSATIONS.items() for t, turn in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return ct.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), tokenizer)


def test_conversations_read_back(trees, tokenizer):
    read = ct.read_conversations(trees, tokenizer)
    found = {}
    for row in sorted(read.collect(), key=lambda r: r.step):
        found.setdefault(row.conv_id, []).append((row.role, row.text))
        assert row.learned == (row.text if row.role == "assistant" else "")
    assert found == {c: [(role or "", text or "") for role, text in turns] for c, turns in CONVERSATIONS.items()}
    digests = {r.conv_id: r for r in ct.conversation_digests(read).collect()}
    assert digests[1].turns_sha256 == digests[6].turns_sha256 != digests[2].turns_sha256
    assert (digests[5].n_turns, digests[5].loss_chars) == (3, 3)


def test_shared_turns_are_written_once_and_visible_below_only(trees):
    nodes = {bytes(r.node): r for r in trees.nodes.collect()}
    prefixes = {tuple(turns[: n + 1]) for turns in CONVERSATIONS.values() for n in range(len(turns))}
    assert len(nodes) == len(prefixes)
    in_order = sorted(nodes.values(), key=lambda r: r.offset)
    place = 0
    for row in in_order:
        assert row.offset == place
        place += len(row.token_bytes) // 4
    for row in in_order:
        above, at = {bytes(row.node)}, row
        while at.parent is not None:
            at = nodes[bytes(at.parent)]
            above.add(bytes(at.node))
        assert {bytes(r.node) for r in in_order if r.offset <= row.offset < r.visible_to} == above
        assert row.position == sum(len(nodes[n].token_bytes) // 4 for n in above) - len(row.token_bytes) // 4
        assert bytes(at.node) == bytes(row.tree)


def test_loss_covers_the_texts_of_assistants(trees, tokenizer):
    encode, escape = load_encoder(tokenizer), ct.ChatTemplate().escaper()
    want = sorted({p[-1][1] for p in {tuple(t[: n + 1]) for t in CONVERSATIONS.values() for n in range(len(t))} if p[-1][0] == "assistant"})
    losses = [np.frombuffer(r.token_bytes, "<u4")[r.loss_start : r.loss_end].tolist() for r in trees.nodes.collect()]
    for text in filter(None, want):
        assert encode(escape(text)).tolist() in losses


def test_escapes_are_reversible():
    template, draw = ct.ChatTemplate(), random.Random(5)
    escape, unescape = template.escaper(), template.unescaper()
    pieces = [*template.control, *(c[:1] for c in template.control), *(c[1:] for c in template.control), "\\", "\\\\", "a"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randrange(8)))
        assert unescape(escape(text)) == text
        assert not any(control in escape(text) for control in template.control)


def test_no_conversations(spark, tokenizer):
    trees = ct.format_conversations(spark.createDataFrame([], SCHEMA), tokenizer)
    assert trees.nodes.count() == 0
    assert ct.conversation_digests(ct.read_conversations(trees, tokenizer)).count() == 0
