"""Merge conversations that begin alike into a trie of turns.

Each different beginning of conversations is a node, so turns that many conversations
share are stored, or computed, once.

1. The first d turns of a conversation are known by a 128-bit hash, which grows turn by
   turn.  Only hashes and word counts are shuffled, never texts.
2. A count-min sketch of all these hashes proves for most of them that no other
   conversation begins this way.  The rest of such a conversation is a chain of nodes,
   made in place.
3. Only beginnings that may be shared are shuffled and grouped exactly.

Every node belongs to the smallest conversation that has it.  A figure for all nodes
below a node is then a sum over conversations: each adds up what its own nodes below
that point hold.  So no step goes through the trie level by level.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from . import count_min
from .components import stored

_KEYS = [f"key{k}" for k in range(count_min.ROWS)]
_UP = [f"up{k}" for k in range(count_min.ROWS)]


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every ``depth`` of every conversation: the hash of its turns so far
    (``key0`` and ``key1``), that of one turn less (``up0`` and ``up1``), the words of
    the latest turn, and whether it is the ``last``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256).alias("content"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "content")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumns(
        {"depth": F.row_number().over(order).cast("long"), "last": F.lead("conv_id").over(order).isNull()}
    )
    own = {f"own{k}": F.xxhash64(F.lit(k), "depth", "content") for k in range(count_min.ROWS)}
    hashed = placed.withColumns(own).withColumns({key: F.bit_xor(f"own{k}").over(so_far) for k, key in enumerate(_KEYS)})
    up = [F.col(key).bitwiseXOR(F.col(f"own{k}")).alias(_UP[k]) for k, key in enumerate(_KEYS)]
    found = hashed.select("conv_id", "depth", *_KEYS, *up, "words", "last")

    def roots(ids: DataFrame, last: bool) -> DataFrame:
        zeros = [F.lit(0).cast("long").alias(c) for c in ("depth", *_KEYS, *_UP, "words")]
        return ids.select("conv_id", *zeros, F.lit(last).alias("last"))

    begun = turns.where("conv_id is not null").select("conv_id").distinct()
    found = found.union(roots(begun, False))
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select("conv_id").distinct()
        found = found.union(roots(listed.join(begun, "conv_id", "left_anti"), True))
    return found


def _screen(rows: DataFrame) -> DataFrame:
    """Add ``alone``: no other conversation shares the turns so far, nor one turn less."""
    sent = rows.sparkSession.sparkContext.broadcast(count_min.fit(rows))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, up = (
                count_min.may_repeat(sent.value, [batch.column(c).to_numpy(zero_copy_only=False) for c in names])
                for names in (_KEYS, _UP)
            )
            yield batch.append_column("alone", pa.array(~own & ~up))

    return rows.mapInArrow(screen, StructType([*rows.schema, StructField("alone", BooleanType())]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  A missing role or text
    counts as empty.  Turns are in order of their number, missing ones first; those with
    the same number by role, then by a hash of their content, and repeated rows count as
    turns of their own.  Rows without ``conv_id`` are left out.  ``conversations`` may
    list further conversations, which have no turns.

    Nodes are known by ``conv_id``, the smallest conversation that has them, and
    ``depth``, their number of turns.  All conversations share the root, of depth 0.
    Other columns: ``parent_conv_id`` (none for the root); ``n_convs``; ``n_children``;
    ``n_ends``, the conversations that end here; and, for the node and all below it,
    ``n_leaves``, those without children, and ``saved_words``, the words that
    conversations share with an earlier one.

    The second table has ``conv_id``, ``node_conv_id`` and ``depth``.
    """
    rows = _screen(stored(beginnings(turns, conversations), "beginnings"))
    n = lambda value: F.lit(value).cast("long")
    alone = rows.where("alone")
    chains = alone.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id"),
        n(1).alias("n_convs"),
        F.when(F.col("last"), n(0)).otherwise(n(1)).alias("n_children"),
        F.col("last").cast("long").alias("n_ends"),
        n(1).alias("n_leaves"),
        n(0).alias("saved_words"),
    )
    shared = stored(rows.where("not alone").drop("alone", *_UP), "shared-beginnings")
    groups = stored(
        shared.groupBy(_KEYS).agg(
            F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends")
        ),
        "shared-nodes",
    )
    # From the last turn to the first.  A depth that isn't here belongs to a chain.
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    to_here = upward.rowsBetween(Window.unboundedPreceding, 0)
    owns = F.col("owner") == F.col("conv_id")
    above, below = F.lead(F.struct("depth", "owner")).over(upward), F.lag(F.struct("depth", "owner")).over(upward)
    members = stored(
        shared.join(groups, _KEYS).select(
            "*",
            F.when(above["depth"] == F.col("depth") - 1, above["owner"])
            .when(F.col("depth") > 0, F.col("conv_id"))
            .alias("parent"),
            F.when(F.col("last"), n(0))
            .when(below["depth"] == F.col("depth") + 1, (below["owner"] == F.col("conv_id")).cast("long"))
            .otherwise(n(1))
            .alias("child"),
            F.first(~F.col("last") | (owns & (F.col("n_ends") == F.col("n_convs")))).over(to_here).cast("long").alias("leaf"),
            F.sum(F.when(owns, (F.col("n_convs") - 1) * F.col("words")).otherwise(n(0))).over(to_here).alias("saved"),
        ),
        "shared-members",
    )
    nodes = members.groupBy(_KEYS).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min(F.when(owns, F.col("parent"))).alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.count_if("last").alias("n_ends"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_words"),
    )
    ends = members.where("last").select("conv_id", F.col("owner").alias("node_conv_id"), "depth")
    ends = ends.union(alone.where("last").select("conv_id", "conv_id", "depth"))
    return nodes.drop(*_KEYS).union(chains), ends
