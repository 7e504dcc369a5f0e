"""A Merkle tree over a dataset, with the proof of every row, by butterfly exchange.

Rows are leaves in the order of their ids, one subtree for each source.  They
are cut into aligned blocks of consecutive leaves, which compute their own
subtrees.  Then blocks exchange roots round by round: in each round, the
blocks in the same place of up to ``fanout`` neighbouring subtrees form a
group, swap the roots of their subtrees and all hash the parent.  So every
block ends up with the root of the whole tree and all siblings on the way,
and nothing is handed back down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrstar.operators.keys import assign_keys
from hrstar.sources.sinks import stage

FANOUT = 16
BLOCK_LEVELS = 2  # levels of the tree inside a block, whose size is fanout ** levels
ROUNDS_TYPE = "array<struct<place:int,run:array<string>>>"


def record_digest(columns: Sequence[str | Column]) -> Column:
    """The SHA-256 of a row: each value's length in bytes, a colon and the value; ``-`` for NULL."""
    def part(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def run_digest(digests: Sequence[str]) -> str:
    """The parent of a run of nodes."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def subtree(digests: Sequence[str], fanout: int, levels: int) -> list[list[str]]:
    """The nodes of each level, from the leaves up; every level hashes runs of ``fanout`` nodes."""
    found = [list(digests)]
    for _ in range(levels):
        below = found[-1]
        found.append([run_digest(below[at : at + fanout]) for at in range(0, len(below), fanout)])
    return found


def fold(digest: str, rounds: Sequence[tuple[int, Sequence[str]]]) -> str:
    """The root that a node leads to, given its place in its run and that run, level by level."""
    for place, run in rounds:
        digest = run_digest([*run[:place], digest, *run[place + 1 :]])
    return digest


def exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """``root`` and the ``rounds`` that lead there, for each block of each tree.

    ``blocks`` has ``tree``, how many ``blocks`` that has, ``block`` (from 0,
    without gaps) and ``digest``.  In round r, a block speaks for its subtree
    of ``fanout ** r`` blocks to the blocks in the same place of the
    neighbouring subtrees, so a group never has more than ``fanout`` messages.
    Where the last subtree has fewer blocks, each of them also speaks to
    the places that it lacks.
    """
    state = blocks.withColumn("rounds", F.array().cast(ROUNDS_TYPE))
    most, width = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while width < most:
        inside = F.col("block") % width
        speakers = F.least(F.lit(width), F.col("blocks") - F.col("block") + inside)
        sent = state.select(
            "*", F.floor(F.col("block") / (width * fanout)).alias("group"),
            F.floor(F.col("block") / width).alias("node"), inside.alias("inside"),
            F.explode(F.sequence(inside, F.lit(width - 1).cast("long"), speakers)).alias("place"),
        )
        own = F.struct("block", "blocks", "node", F.col("digest").alias("before"), "rounds")
        heard = (
            sent.groupBy("tree", "group", "place")
            .agg(
                F.sort_array(F.collect_list(F.struct("node", "digest"))).alias("nodes"),
                F.collect_list(F.when(F.col("place") == F.col("inside"), own)).alias("listeners"),
            )
            .select("tree", F.col("nodes.digest").alias("run"), F.inline("listeners"))
        )
        step = F.struct((F.col("node") % fanout).cast("int").alias("place"), "run")
        goes_on = F.col("blocks") > width
        state = heard.select(
            "tree", "block", "blocks",
            F.when(goes_on, F.sha2(F.array_join("run", ""), 256)).otherwise(F.col("before")).alias("digest"),
            F.when(goes_on, F.array_append("rounds", step)).otherwise(F.col("rounds")).alias("rounds"),
        )
        width *= fanout
    return state.select("tree", "block", F.col("digest").alias("root"), "rounds")


def _block_levels(leaves: int, whole: int, fanout: int, levels: int) -> int:
    """Levels that a block adds: all of them, unless it is the whole tree and needs fewer."""
    return next((n for n in range(levels) if whole == leaves <= fanout**n), levels)


def merkle_manifest(
    rows: DataFrame, leaf: Column, check: Column | None = None, id_col: str = "doc_id", source_col: str = "source",
    fanout: int = FANOUT, levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """The Merkle tree over all rows, as blocks that each hold their own way to the root.

    ``leaf`` is the digest of a row, such as ``record_digest`` gives, and
    ``check`` the digest of the same row as someone else has it.  Within a
    source, leaves ascend by id; every ``fanout`` consecutive nodes hash to
    their parent until one is left, the ``subroot``.  The subroots, ordered by
    source with NULL first, hash to the ``root`` in the same way.

    One row per block: ``source``, its leaves as ``rows`` (``key``, ``id``,
    ``leaf``, ``check``), ``whole`` (the leaves of its source), ``subroot``, ``root``
    and ``rounds``, the block's place in each run on the way from its own root
    to the last, with that run.  ``verify_rows`` reads it.

    NULL ids come first, and rows with equal ids are ordered by their digests,
    so repeated rows are leaves of their own.  An empty table has no blocks.
    Other columns play no part.
    """
    spark = rows.sparkSession
    # A struct makes NULL a source like any other.
    leaves, _ = stage(rows.select(
        F.struct(F.col(source_col).alias("source")).alias("of"), F.col(id_col).alias("id"),
        leaf.alias("leaf"), (leaf if check is None else check).alias("check"),
    ), spark, "merkle-leaves")
    numbered = assign_keys(leaves, ["of", "id", "leaf", "check"], "key", 0)
    sources = numbered.groupBy("of").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("whole"))
    sources, _ = stage(assign_keys(sources, ["of"], "tree", 0), spark, "merkle-sources")

    size = fanout**levels
    blocks, _ = stage(
        numbered.join(sources, "of")
        .groupBy("tree", F.floor((F.col("key") - F.col("first")) / size).alias("block"), "whole")
        .agg(F.sort_array(F.collect_list(F.struct("key", "id", "leaf", "check"))).alias("rows")),
        spark, "merkle-blocks")

    def block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                subtree(digests, fanout, _block_levels(len(digests), whole, fanout, levels))[-1][0]
                for digests, whole in zip(batch["leaves"].to_pylist(), batch["whole"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["tree"], batch["block"], batch["blocks"], pa.array(found, pa.string())],
                ["tree", "block", "blocks", "digest"])

    roots = blocks.select(
        "tree", "block", F.ceil(F.col("whole") / size).alias("blocks"), "whole", F.col("rows.leaf").alias("leaves")
    ).mapInArrow(block_roots, "tree long, block long, blocks long, digest string")
    within, _ = stage(exchange(stage(roots, spark, "merkle-roots")[0], fanout), spark, "merkle-within")
    subroots = within.where("block = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("block"), F.lit(sources.count()).cast("long").alias("blocks"),
        F.col("root").alias("digest"))
    tops = exchange(subroots, fanout).select(F.col("block").alias("tree"), "root", F.col("rounds").alias("last"))
    tops, _ = stage(tops.join(sources, "tree").select("tree", "of.source", "root", "last"), spark, "merkle-tops")
    return (
        blocks.join(within.withColumnRenamed("root", "subroot"), ["tree", "block"]).join(tops, "tree")
        .select("source", "whole", "rows", "subroot", "root", F.concat("rounds", "last").alias("rounds"))
    )


def verify_rows(manifest: DataFrame, fanout: int = FANOUT, levels: int = BLOCK_LEVELS, siblings: bool = False) -> DataFrame:
    """Each row of a manifest with its proof, and whether its check digest verifies.

    Columns: ``id``, ``source``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (of the siblings: the other nodes of each run on the way to the root, from
    the bottom, left to right), ``folded_root`` (what the check digest leads to
    with these siblings) and ``verified``, whether that is the root.  With
    ``siblings``, they are returned too; they take some kilobytes a row.
    """
    id_type = manifest.schema["rows"].dataType.elementType["id"].dataType.simpleString()

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                block = {name: batch[name][at].as_py() for name in batch.schema.names}
                rows, upward = block["rows"], [(r["place"], r["run"]) for r in block["rounds"]]
                nodes = subtree([r["leaf"] for r in rows], fanout, _block_levels(len(rows), block["whole"], fanout, levels))
                above = [d for place, run in upward for d in (*run[:place], *run[place + 1 :])]
                found = []
                for place, row in enumerate(rows):
                    rounds, beside = [], []
                    for level in nodes[:-1]:
                        start = place // fanout * fanout
                        run, place = level[start : start + fanout], place - start
                        rounds.append((place, run))
                        beside += run[:place] + run[place + 1 :]
                        place = start // fanout
                    folded = fold(row["check"], rounds + upward)
                    beside += above
                    found.append((row["leaf"], block["subroot"], block["root"], run_digest(beside), folded,
                                  folded == block["root"], beside if siblings else None))
                kinds = (*[pa.string()] * 5, pa.bool_(), pa.list_(pa.string()))
                ids = batch["rows"][at].values.field("id")
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([block["source"]] * len(rows), batch.schema.field("source").type),
                     *(pa.array(c, kind) for c, kind in zip(zip(*found), kinds))],
                    ["id", "source", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "siblings"],
                )

    proven = manifest.mapInArrow(
        prove,
        f"id {id_type}, source {dict(manifest.dtypes)['source']}, leaf string, subroot string, root string, "
        "proof_sha256 string, folded_root string, verified boolean, siblings array<string>",
    )
    return proven if siblings else proven.drop("siblings")
