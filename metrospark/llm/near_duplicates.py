"""Group near-identical documents by the word pairs they share.

1. Each document becomes a set of hashed word pairs.  Documents with equal sets form
   one class, and only its first member goes on.
2. MinHash samples of each set are cut into bands.  Sets that agree on a band share a
   bucket.  At a similarity of 0.8 all but one in a million pairs do.
3. All samples are also folded into an *odd sketch*, a bitmap in which each sample
   turns one bit over.  The bits that differ between two sketches tell how many samples
   do, which sorts out most pairs that share a bucket by chance.
4. Each set meets one leader in each of its buckets and is compared in full with the
   most similar ones.  A few turns of this join most groups with few comparisons.
5. Buckets whose members still belong to different groups are searched for all links
   between these groups.  So no link that could join two groups is lost.  Small buckets
   are searched pair by pair.  In large ones the sets are cut into blocks, and a task
   compares a block with the sets outside the largest group; only links leave it.

A link needs a Jaccard similarity of 0.8 of the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import components, stored
from .perfect_hash import mixed
from .words import spaced_words, utf8

#: Bands of four samples each, samples in all, and bits of the odd sketch.
BANDS, ROWS, SAMPLES, BITS = 28, 4, 256, 1024
#: Turns in which sets meet leaders, and leaders that a set is compared with in full.
TURNS, LEADERS = 3, 2
#: Members of the largest bucket that is searched pair by pair, and the shingles that a
#: block of sets holds (a longer set is a block of its own).
PAIRED, BLOCK = 32, 2**17
_SIGNATURE = "n_shingles long, same binary, bands array<long>, sketch array<long>"
_FACTORS = mixed(np.arange(SAMPLES), 11) | np.uint64(1)
_MASKS = mixed(np.arange(SAMPLES), 12)


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct pairs of words; of the word itself if it's alone."""
    words = spaced_words(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) > 1:
        hashes = mixed(hashes[:-1], 1) + hashes[1:]
    return np.unique(mixed(hashes, 2))


def samples(own: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of SAMPLES hash functions."""
    least = np.full(SAMPLES, 2**64 - 1, np.uint64)
    for at in range(0, len(own), 64):  # small enough for the processor's cache
        part = (own[at : at + 64, None] ^ _MASKS) * _FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """A bitmap in which every sample turns over the bit that it hashes to."""
    bit = mixed(least + _MASKS, 3) % np.uint64(BITS)
    odd = np.bincount(bit.astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view("<i8")


def most_differing_bits(similarity: float, deviations: float = 4.5) -> int:
    """Bits in which the sketches of a pair of this similarity hardly ever differ more."""
    apart = SAMPLES * (1 - similarity)
    apart += deviations * np.sqrt(apart * similarity)
    return int(np.ceil(BITS / 2 * (1 - (1 - 2 / BITS) ** (2 * apart)))) + 8


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            own = shingles(text.as_py())
            least = samples(own)
            bands = [xxhash.xxh3_64_intdigest(least[k * ROWS : (k + 1) * ROWS].tobytes()) for k in range(BANDS)]
            rows.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), np.array(bands, np.uint64).view(np.int64), odd_sketch(least)))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        arrays = [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "n_shingles", "same", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], ["node", "own"])


def _alike(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("own_a"), batch.column("own_b"), strict=True):
                x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
                shared = len(x) + len(y) - len(np.unique(np.concatenate((x, y))))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return check


def _across(percent: int, limit: int):
    """Links between the sets of one block (``b``) and other sets (``a``)."""

    def compare(others: pa.Table, block: pa.Table) -> pa.Table:
        found_a, found_b = [], []
        if others.num_rows and block.num_rows:
            sets = [np.frombuffer(v.as_py(), np.uint64) for v in block["own"]]
            sizes = np.array([len(v) for v in sets])
            starts = np.cumsum(sizes) - sizes
            known, place = np.unique(np.concatenate(sets), return_inverse=True)
            nodes, groups = block["b"].to_numpy(), block["component"].to_numpy()
            sketches = np.array(block["sketch"].to_pylist(), np.int64)
            for row in others.select(["a", "component", "sketch", "own"]).to_batches():
                for a, component, sketch, own in zip(*row.columns, strict=True):
                    apart = np.bitwise_count((sketches ^ np.array(sketch.as_py(), np.int64)).view(np.uint64)).sum(axis=1)
                    near = (apart <= limit) & (groups != component.as_py())
                    if near.any():
                        own = np.frombuffer(own.as_py(), np.uint64)
                        shared = np.add.reduceat(np.isin(known, own)[place], starts, dtype=np.int64)
                        hits = nodes[near & (100 * shared >= percent * (sizes + len(own) - shared))]
                        found_a += [a.as_py()] * len(hits)
                        found_b += hits.tolist()
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    return compare


def differing_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(BITS // 64)), F.lit(0))


def merged(group: DataFrame, links: DataFrame) -> DataFrame:
    """Join the groups (``node``, ``component``) that the links (``a``, ``b``) connect."""
    ends = links.join(group.toDF("a", "x"), "a").join(group.toDF("b", "y"), "b")
    wider = components(ends.select(F.col("x").alias("a"), F.col("y").alias("b"))).toDF("component", "wider")
    joined = group.join(wider, "component", "left")
    return stored(joined.select("node", F.coalesce("wider", "component").alias("component")), "groups")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are left out.
    ``component_id`` is the smallest id that links lead to, the document's own
    included, and ``kept`` marks the document with that id.  Words are runs of anything
    but white space, A-Z lower-cased; a single word counts as one shingle.  Documents
    without words, text or id are linked with nothing.  Repeated rows each get a row.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    signed = stored(source.mapInArrow(_sign, f"doc_id long, {_SIGNATURE}"), "signatures")
    present = signed.where("n_shingles > 0 and doc_id is not null")
    classes = stored(
        present.groupBy("same").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
        ),
        "classes",
    )

    # Members of buckets that hold more than one set.
    members = classes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(members.join(shared.drop("n"), ["band", "key"]), "buckets")
    sketches = classes.select("node", "sketch")
    limit = most_differing_bits(percent / 100)

    wanted = buckets.select("node").distinct()
    texts = source.toDF("node", "text").join(wanted, "node")
    sets = stored(texts.mapInArrow(_sets, "node long, own binary").dropDuplicates(["node"]), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) whose full sets are similar enough."""
        both = pairs.join(sets.toDF("a", "own_a"), "a").join(sets.toDF("b", "own_b"), "b")
        return both.select("a", "b", "own_a", "own_b").mapInArrow(_alike(percent), "a long, b long")

    def placed(group: DataFrame) -> DataFrame:
        return buckets.join(group, "node")

    def to_leaders(group: DataFrame, turn: int) -> DataFrame:
        """Each set with the most similar leaders of its buckets that are not in its
        group.  Every turn draws other leaders."""
        members = placed(group)
        drawn = members.groupBy("band", "key").agg(
            F.min_by(F.struct("node", "component"), F.xxhash64("node", "band", F.lit(turn))).alias("leader"),
            (F.min("component") < F.max("component")).alias("split"),
        )
        near = Window.partitionBy("a").orderBy("apart", "b")
        return (
            members.join(drawn.where("split"), ["band", "key"])
            .where("component <> leader.component")
            .select(F.col("node").alias("a"), F.col("leader.node").alias("b"))
            .distinct()
            .join(sketches.toDF("a", "sketch_a"), "a")
            .join(sketches.toDF("b", "sketch_b"), "b")
            .select("a", "b", differing_bits("sketch_a", "sketch_b").alias("apart"))
            .where(F.col("apart") <= limit)
            .withColumn("n", F.row_number().over(near))
            .where(F.col("n") <= LEADERS)
        )

    group = classes.select("node", F.col("node").alias("component"))
    for turn in range(TURNS):
        group = merged(group, confirmed(to_leaders(group, turn)))

    # Links between different groups in one bucket; those inside the largest are known.
    tally = placed(group).groupBy("band", "key", "component").agg(F.count("*").alias("n"))
    mixed_up = (
        tally.groupBy("band", "key")
        .agg(F.count("*").alias("groups"), F.sum("n").alias("members"), F.max(F.struct("n", "component"))["component"].alias("main"))
        .where("groups > 1")
    )
    left = stored(placed(group).join(mixed_up.drop("groups"), ["band", "key"]), "left")

    def pair_by_pair(few: DataFrame) -> DataFrame:
        few = few.join(classes.select("node", "bands", "sketch"), "node")
        other = few.select("band", "key", *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "bands", "sketch")))
        shares = F.zip_with("bands", "bands_b", lambda x, y: x == y)
        return confirmed(
            few.where("component <> main")
            .join(other, ["band", "key"])
            .where("component <> component_b and (component_b = main or node < node_b)")
            .where(differing_bits("sketch", "sketch_b") <= limit)
            .select(F.col("node").alias("a"), F.col("node_b").alias("b"))
            .distinct()
        )

    def block_by_block(many: DataFrame) -> DataFrame:
        """Each set has its block in the largest of its buckets.  The sets outside a
        bucket's main group meet all blocks that have members in the bucket."""
        facts = classes.select("node", "n_shingles", "sketch")
        sized = many.join(facts.drop("sketch"), "node")
        size = sized.groupBy("band", "key").agg(F.sum("n_shingles").alias("size"))
        homes = sized.join(size, ["band", "key"]).groupBy("node", "component").agg(F.max(F.struct("size", "band", "key")).alias("home"))
        part = F.pmod(F.xxhash64("node"), F.ceil(F.col("home.size") / BLOCK))
        blocks = stored(homes.select("node", "component", F.xxhash64("home.band", "home.key", part).alias("block")), "blocks")
        present = many.join(blocks.select("node", "block"), "node").select("band", "key", "block").distinct()
        meets = stored(
            many.where("component <> main").select("band", "key", "node", "component")
            .join(present, ["band", "key"])
            .select("node", "component", "block")
            .distinct()
            .join(facts, "node"),
            "meets",
        )
        # The sets that meet a block are dealt to as many tasks as their size asks for.
        turns = meets.groupBy("block").agg(F.ceil(F.sum("n_shingles") / (8 * BLOCK)).alias("turns"))
        full = sets.join(facts.drop("n_shingles"), "node")
        others = (
            meets.drop("n_shingles", "sketch").join(turns, "block").join(full, "node")
            .select("block", F.pmod(F.xxhash64("node", F.lit(1)), "turns").alias("turn"), F.col("node").alias("a"), "component", "sketch", "own")
        )
        held = (
            blocks.join(turns, "block").join(full, "node")
            .select("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn"), F.col("node").alias("b"), "component", "sketch", "own")
        )
        held = held.toDF(*held.columns)  # its own columns, though both sides read the same tables
        both = others.groupBy("block", "turn").cogroup(held.groupBy("block", "turn"))
        return both.applyInArrow(_across(percent, limit), "a long, b long")

    small = F.col("members") <= PAIRED
    group = merged(group, pair_by_pair(left.where(small)).union(block_by_block(left.where(~small))))

    named = classes.join(group, "node").select("same", "component")
    out = signed.select("doc_id", "n_shingles", "same").join(named, "same", "left")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "doc_id"))
    own = F.when(F.col("doc_id").isNotNull(), own)
    return out.select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept")
    )
