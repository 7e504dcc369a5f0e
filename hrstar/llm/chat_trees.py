"""Chat formatting as prefix trees: turns that conversations share are written once.

Every turn is a node below the turn before it, so conversations with the same
first turns share their nodes.  All trees are written depth-first into one
stream of tokens; position ids and visible ranges let a model read each path
of the stream as if it were a conversation of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrstar.llm.encoders import load_decoder, load_encoder
from hrstar.operators.keys import assign_keys, total_before
from hrstar.operators.skew import join_frequent
from hrstar.sources.sinks import stage

NODE_BYTES = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Marks a turn as ``start role middle text end``.

    Inside roles and texts, each of the ``control`` strings gets a backslash
    after its first character, and one more if it has some already, which
    reading takes away again.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    control: Sequence[str] = (
        "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>",
        "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    )

    def _controls(self, slashes: str) -> re.Pattern:
        by_first: dict[str, list[str]] = {}
        for text in self.control:
            by_first.setdefault(text[0], []).append(re.escape(text[1:]))
        return re.compile("|".join(f"{re.escape(c)}{slashes}(?={'|'.join(rest)})" for c, rest in by_first.items()))

    def escaper(self):
        found = self._controls(r"\\*")
        return lambda text: found.sub(lambda m: m[0] + "\\", text)

    def unescaper(self):
        found = self._controls(r"\\+")
        return lambda text: found.sub(lambda m: m[0][:-1], text)


@dataclass(frozen=True)
class ChatTrees:
    """Conversations as trees.

    ``nodes``: one row per node, with the ``tree`` (its root's ``node``) and
    ``parent``, the ``offset`` of its first token in the stream, that token's
    ``position`` id, its ``token_bytes`` (little-endian unsigned 32-bit ids),
    and the tokens from ``loss_start`` to ``loss_end`` that are to be learned.
    A token may attend to the nodes that reach over it, from their ``offset``
    to their ``visible_to``: these are its own node and those above.

    ``turns``: the ``node`` of each ``step`` (from 0) of each conversation.
    """

    nodes: DataFrame
    turns: DataFrame


def _formatted(rows: DataFrame, tokenizer_path: str, template: ChatTemplate, learned: Sequence[str]) -> DataFrame:
    """Each turn as tokens, with a digest of its formatted text."""

    def encode_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, escape = load_encoder(tokenizer_path), template.escaper()
        for batch in batches:
            out = []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                parts = (template.start + escape(role or "") + template.middle, escape(text or ""), template.end)
                head, body, tail = map(encode, parts)
                first, last = (len(head), len(head) + len(body)) if role in learned else (0, 0)
                digest = hashlib.blake2b("".join(parts).encode(), digest_size=NODE_BYTES).digest()
                tokens = np.concatenate([head, body, tail]).astype("<u4")
                out.append((digest, tokens.tobytes(), len(tokens), first, last))
            columns = zip(*out) if out else [()] * 5
            kinds = pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["conv_id", "turn", "digest", "token_bytes", "n_tokens", "loss_start", "loss_end"],
            )

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(
        encode_turns,
        f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, digest binary, token_bytes binary, "
        "n_tokens long, loss_start long, loss_end long",
    )


def _chained(turns: DataFrame) -> DataFrame:
    """Each turn with its node and position, and one more row with the path of each conversation.

    A node's id is a digest of its turn and all turns before it.  The turns of
    a conversation pass one by one, so its length is no burden on memory but
    for the path, which is the ids of its nodes in a row.
    """

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, path, position, ids = None, bytearray(), 0, None

        def row(n_tokens=None, tokens=None, loss=(None, None), whole=None) -> tuple:
            node, parent = bytes(path[-NODE_BYTES:]), bytes(path[-2 * NODE_BYTES : -NODE_BYTES])
            return (conv, len(path) // NODE_BYTES - 1, bytes(path[:NODE_BYTES]), parent or None, node,
                    position, n_tokens, tokens, *loss, whole)

        def written(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), [ids, *kinds.values()])]
            return iter(pa.Table.from_arrays(columns, ["conv_id", *kinds]).to_batches()) if rows else iter(())

        for batch in batches:
            ids, rows = batch.schema.field("conv_id").type, []
            columns = (batch[c].to_pylist() for c in ("conv_id", "digest", "token_bytes", "n_tokens", "loss_start", "loss_end"))
            for new_conv, digest, tokens, n_tokens, *loss in zip(*columns):
                if path and new_conv != conv:
                    rows.append(row(whole=bytes(path)))
                    path, position = bytearray(), 0
                conv = new_conv
                path += hashlib.blake2b(path[-NODE_BYTES:] + digest, digest_size=NODE_BYTES).digest()
                rows.append(row(n_tokens, tokens, loss))
                position += n_tokens
            yield from written(rows)
        if path:
            yield from written([row(whole=bytes(path))])

    binary, long = pa.binary(), pa.int64()
    kinds = {
        "step": long, "tree": binary, "parent": binary, "node": binary, "position": long, "n_tokens": long,
        "token_bytes": binary, "loss_start": long, "loss_end": long, "path": binary,
    }
    schema = ", ".join(f"{name} {'binary' if kind == binary else 'long'}" for name, kind in kinds.items())
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").mapInArrow(
        chain, f"conv_id {dict(turns.dtypes)['conv_id']}, {schema}"
    )


def format_conversations(
    conversations: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate(),
    learned: Sequence[str] = ("assistant",), id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> ChatTrees:
    """Prefix trees of all conversations, written depth-first.

    Sorted by the ids of their turns, conversations that share first turns lie
    side by side.  Each conversation adds the turns that none before it has,
    and a node's subtree ends with the last conversation that holds it.  So
    the depth-first order takes one sort and running totals, and no task holds
    a tree, however many conversations begin alike.

    The vocabulary must give back every text that it encodes, as byte-level
    ones do.  NULL roles and texts count as empty, and so do turns without
    them: they are nodes as well.  Turns with equal or NULL numbers follow
    each other in a fixed order, NULL first; repeated rows are turns of their
    own.  Rows with a NULL id are one conversation.  Other columns play no part.
    """
    spark = conversations.sparkSession
    rows = conversations.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.col(role_col).alias("role"), F.col(text_col).alias("text"),
    )
    chained, _ = stage(_chained(_formatted(rows, tokenizer_path, template, learned)), spark, "chat-turns")
    turns = chained.where("path IS NULL")

    paths = assign_keys(chained.where("path IS NOT NULL").select("path").distinct(), ["path"], "rank")
    steps = F.sequence(F.lit(1), F.length("path") - NODE_BYTES + 1, F.lit(NODE_BYTES))
    spans = (
        paths.select("rank", "path", F.explode(steps).alias("at"))
        .groupBy(F.expr(f"substring(path, at, {NODE_BYTES})").alias("node"))
        .agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    )
    contents = turns.select(
        "tree", "parent", "node", "position", "n_tokens", "token_bytes", "loss_start", "loss_end").dropDuplicates(["node"])
    placed, _ = stage(contents.join(spans, "node"), spark, "chat-nodes")

    added = placed.groupBy("first").agg(F.sum("n_tokens").alias("added"), F.min("position").alias("base"))
    added, _ = stage(total_before(added, "first", "added", "begin"), spark, "chat-runs")
    ends = added.select(F.col("first").alias("last"), (F.col("begin") + F.col("added")).alias("visible_to"))
    nodes = placed.join(added, "first").join(ends, "last").select(
        "tree", "parent", "node", (F.col("begin") + F.col("position") - F.col("base")).alias("offset"),
        "position", "visible_to", "token_bytes", "loss_start", "loss_end",
    )
    return ChatTrees(nodes, turns.select("conv_id", "step", "node"))


READ_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def read_conversations(trees: ChatTrees, tokenizer_path: str, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The turns of each conversation, read back from the tokens of its nodes.

    Columns: ``conv_id``, ``step``, ``role``, ``text``, ``learned`` (the text
    under the loss mask) and ``formatted_chars``, the length of the turn as
    it is written.  A node that does not follow the template is an error.
    """
    form = re.compile(f"{re.escape(template.start)}(.*?){re.escape(template.middle)}(.*){re.escape(template.end)}", re.S)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, unescape = load_decoder(tokenizer_path), template.unescaper()
        for batch in batches:
            found = []
            for tokens, start, end in zip(*(batch[c].to_pylist() for c in ("token_bytes", "loss_start", "loss_end"))):
                ids = np.frombuffer(tokens, "<u4")
                written = decode(ids)
                turn = form.fullmatch(written)
                if not turn:
                    raise ValueError("a node does not follow the chat template")
                found.append((unescape(turn[1]), unescape(turn[2]), unescape(decode(ids[start:end])), len(written)))
            columns = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["step"],
                 *(pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64())))],
                ["conv_id", "step", "role", "text", "learned", "formatted_chars"],
            )

    nodes = trees.nodes.select("node", "token_bytes", "loss_start", "loss_end")
    found = join_frequent(trees.turns, nodes, "node", F.xxhash64("conv_id", "step"))
    kind = dict(trees.turns.dtypes)["conv_id"]
    return found.select("conv_id", "step", "token_bytes", "loss_start", "loss_end").mapInArrow(
        read, f"conv_id {kind}, step long, role string, text string, learned string, formatted_chars long"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation: its number of turns, and digests of them and of its learned text.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn.
    The turns of a conversation pass through their task one by one.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, count = None, 0

        def summary():
            return conv, count, whole.hexdigest(), learned_chars, learned.hexdigest(), written

        def table(rows):
            return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names).to_batches()

        for batch in batches:
            kinds = batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
            rows = []
            columns = (batch[c].to_pylist() for c in ("conv_id", "role", "text", "learned", "formatted_chars"))
            for new_conv, role, text, loss, chars in zip(*columns):
                if not count or new_conv != conv:
                    if count:
                        rows.append(summary())
                    whole, learned = hashlib.sha256(), hashlib.sha256()
                    conv, count, learned_chars, written = new_conv, 0, 0, 0
                whole.update(f"{role}\n{text}\n".encode())
                learned.update(loss.encode())
                count, learned_chars, written = count + 1, learned_chars + len(loss), written + chars
            if rows:
                yield from table(rows)
        if count:
            yield from table([summary()])

    names = ["conv_id", *(part.split()[0] for part in READ_SCHEMA.split(", "))]
    kind = dict(turns.dtypes)["conv_id"]
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(
        digest, f"conv_id {kind}, {READ_SCHEMA}"
    )
