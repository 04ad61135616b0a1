"""The trie of conversation prefixes, built from vertical bitmaps.

Every turn of every conversation is one small row: where it stands and a digest of what was said. The rows
are sorted by conversation and cut into shards of bounded size, anywhere, even within a conversation. A shard
indexes each (position, turn) to the set of its conversations, as the bits of one integer. The trie is walked
depth first: the set of a node, intersected with the postings of the next position, gives its children, and
its bits give their number of conversations and those that end there.

A node is known by its depth and the XOR of the digests of its (position, turn) pairs, so a shard can start
in the middle of a conversation, and the parts of a node from several shards are added up by Spark. Sums over
subtrees need no walk: every node hands its own share to its smallest conversation, and a node's total is what
its conversations hold from that depth on.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludica.llm.common import Stages, read_table

SHARD_TURNS = 50_000
FAMILY, HEAD = 100, 6  # conversations that share an opening, and one more than the most turns they share
NODE = ["depth", "a", "b"]


def digest(*columns) -> dict:
    """Two 64-bit digests of the columns."""
    return {"a": F.xxhash64(F.lit(1), *columns), "b": F.xxhash64(F.lit(2), *columns)}


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, a, b, chars): turns in order of `turn`, null first; ties in order of their digests."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = [d.alias(name) for name, d in digest(role, text).items()]
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", F.length(text).alias("chars"), *said)
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    return turns.withColumn("place", F.row_number().over(order) - 1).drop("turn")


def shared_openings(turns: DataFrame) -> DataFrame:
    """The same conversations, each opened by the first turns of the first one of its family.

    An id's checksum says how many turns it takes over, in place of as many of its own. Every conversation
    also gets a start row (place -1), so one without turns stays in the table.
    """
    opening = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % HEAD).alias("opening")
    family = (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("family")
    ids = turns.where("place = 0").select("conv_id", opening, family)
    heads = turns.where((F.col("conv_id") % FAMILY == 0) & (F.col("place") < HEAD - 1))
    taken = ids.join(heads.withColumnRenamed("conv_id", "family"), "family").where("place < opening")
    own = turns.select("*", opening).where("place >= opening")
    start = ids.select("conv_id", F.lit(-1).alias("place"), F.lit(0).alias("chars"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    return taken.select(start.columns).unionByName(own.select(start.columns)).unionByName(start)


def with_nodes(turns: DataFrame) -> DataFrame:
    """Adds each row's node (depth, a, b), its parent (up_a, up_b), its own `turn` digest and whether it is the `last`."""
    order = Window.partitionBy("conv_id").orderBy("place")
    placed = turns.withColumns({"depth": F.row_number().over(order) - 1, "last": F.lead("place").over(order).isNull()})
    pair = placed.withColumns({f"turn_{c}": d for c, d in digest("depth", "a", "b").items()})
    path = {c: F.expr(f"bit_xor(turn_{c})").over(order.rowsBetween(Window.unboundedPreceding, 0)) for c in ("a", "b")}
    return pair.withColumns(path).select("conv_id", *NODE, "chars", "last", "turn_a", "turn_b")


def _places(bits: int):
    """The positions of the bits that are set, lowest first."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def walk(rows: pd.DataFrame):
    """(depth, a, b, up_a, up_b, chars, conversations, smallest, ends) of every node of one shard.

    `rows` are turns of several conversations in order; the first conversation may begin in its middle and the
    last may stop before its end.
    """
    columns = zip(*(rows[c].tolist() for c in ("conv_id", *NODE, "chars", "last", "turn_a", "turn_b")))
    ids, begins, turns, postings, ended = [], [], [], {}, {}
    for conv_id, depth, a, b, chars, last, turn_a, turn_b in columns:
        if not ids or ids[-1] != conv_id:
            ids.append(conv_id)
            begins.append((depth, a ^ turn_a, b ^ turn_b))
            turns.append([])
        bit = 1 << (len(ids) - 1)
        key = depth, turn_a, turn_b
        turns[-1].append((turn_a, turn_b, chars))
        postings[key] = postings.get(key, 0) | bit
        if last:
            ended[depth] = ended.get(depth, 0) | bit
    starts: dict = {}
    for i, begin in enumerate(begins):
        starts[begin] = starts.get(begin, 0) | 1 << i
    stack = [(*begin, bits) for begin, bits in starts.items()]
    while stack:
        depth, up_a, up_b, bits = stack.pop()  # the children of this node stand at `depth`
        while bits:
            first = (bits & -bits).bit_length() - 1
            at = depth - begins[first][0]
            if at == len(turns[first]):  # stops here, or goes on in the next shard
                bits &= bits - 1
                continue
            turn_a, turn_b, chars = turns[first][at]
            child = bits & postings[depth, turn_a, turn_b]
            bits ^= child
            ends = child & ended.get(depth, 0)
            a, b = up_a ^ turn_a, up_b ^ turn_b
            yield depth, a, b, up_a, up_b, chars, child.bit_count(), ids[first], ",".join(str(ids[i]) for i in _places(ends)) or None
            stack.append((depth + 1, a, b, child))


def _shards(batches):
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= SHARD_TURNS:
            yield pd.concat(held)
            held, size = [], 0
    if size:
        yield pd.concat(held)


def shard_nodes(turns: DataFrame) -> DataFrame:
    """The nodes of every shard; their `ends` are lists of ids, in ascending order within and across shards."""
    names = [*NODE, "up_a", "up_b", "chars", "n_convs", "conv_id", "ends"]

    def nodes(batches):
        for shard in _shards(batches):
            found = pd.DataFrame(walk(shard), columns=names)
            for at in range(0, len(found), 10_000):
                yield found.iloc[at : at + 10_000]

    ordered = turns.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    schema = "depth long, a long, b long, up_a long, up_b long, chars long, n_convs long, conv_id long, ends string"
    return ordered.mapInPandas(nodes, schema)


def end_digests(parts: DataFrame) -> DataFrame:
    """(depth, a, b, ends_sha256): the digest of each node's ids, joined by commas across its parts.

    The parts stream through a task one by one, so a node at which very many conversations end needs no memory.
    """

    def digests(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for depth, a, b, ends in batch[[*NODE, "ends"]].itertuples(index=False):
                if node != (depth, a, b):
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (depth, a, b), hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ends.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    ended = parts.where("ends is not null").select(*NODE, "conv_id", "ends", F.substring_index("ends", ",", 1).cast("long").alias("first"))
    ended = ended.repartition(*NODE).sortWithinPartitions(*NODE, "first")
    return ended.mapInPandas(digests, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in `turns`.

    `turns` has a start row for every conversation and its turns: (conv_id, place, a, b, chars). Columns:
    conv_id, the smallest conversation that begins so; depth; parent_conv_id; n_convs; n_children; n_leaves,
    the ends of branches below; saved_tokens, the characters that later conversations repeat in the subtree;
    ends_sha256, a digest of the conversations that end there. Without conversations there are no rows.
    """
    stages = Stages(turns.sparkSession)
    turns = stages.keep("turns", with_nodes(turns))
    parts = stages.keep("parts", shard_nodes(turns))
    nodes = parts.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), *[F.first(c).alias(c) for c in ("up_a", "up_b", "chars")]
    )
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"))
    children = children.agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"])
    nodes = stages.keep("nodes", nodes.join(end_digests(parts), NODE, "left"))

    shares = nodes.where("n_convs > 1 or n_children = 0").select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf")
    )
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    held = turns.select("conv_id", *NODE).join(shares, ["conv_id", "depth"], "left")
    held = held.select(*NODE, *[F.coalesce(F.sum(c).over(onwards), F.lit(0)).alias(c) for c in ("saved", "leaf")])
    totals = held.groupBy(*NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    stages.keep_only("turns", "nodes")
    whole = nodes.join(totals, NODE).join(above, ["depth", "up_a", "up_b"], "left")
    none = hashlib.sha256().hexdigest()
    return whole.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )


def conversation_trie(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prefix trie of all conversations, with the openings that families of them share."""
    return prefix_trie(shared_openings(numbered_turns(read_table(spark, source_dir, "conversations"))))
