"""The tree of shared beginnings of conversations.

Conversations may begin with turns borrowed from another one. A run of turns has
a fingerprint, the product of its turns in a monoid: its length and a number
modulo ``MODULUS``. The fingerprint of borrowed turns followed by own ones is
computed from the two parts' products, so no joined conversation is ever written
out, and a conversation cut between tasks is put together in the same way.

Equal fingerprints are checked, not trusted: all conversations at a node must
come from one parent node and end with the same stored turn. If they don't, all
fingerprints are made again with another multiplier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.sources.work_tables import discard, written
from driftwood.operators.sequence import running_sum_before
from driftwood.sources.tables import read_table

MODULUS = (1 << 61) - 1
FIRST_MULTIPLIER = 1_000_003
# Ids are joined in runs of this many neighbouring values before they are hashed.
IDS_IN_A_RUN = 4096
WORD = r"[^\x20\x09-\x0D]+"

_PIECES = "conv_id long, turn_ref binary, words long, range int, at long, product long"


def _turn_value(turn_ref: bytes, modulus: int) -> int:
    return int.from_bytes(turn_ref[:8]) % modulus


def stored_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with ``turn_ref``, a SHA-256 of role and text, and ``words`` of the text."""
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    content = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    return turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("tie"),
                        F.unhex(F.sha2(content, 256)).alias("turn_ref"),
                        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))


def _products(turns: DataFrame, multiplier: int, modulus: int) -> DataFrame:
    """Each turn's place in its conversation, from 1, and the product of all turns up to it.

    Turns are sorted over tasks by ranges. A conversation that crosses into another
    range is continued there with the product of its earlier ranges.
    """
    def multiplied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, conversation, at, product = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            rows = []
            for conv_id, turn_ref in zip(batch["conv_id"], batch["turn_ref"], strict=True):
                if conv_id != conversation:
                    conversation, at, product = conv_id, 0, 0
                at, product = at + 1, (product * multiplier + _turn_value(turn_ref, modulus)) % modulus
                rows.append((part, at, product))
            yield pd.concat([batch[["conv_id", "turn_ref", "words"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["range", "at", "product"])], axis=1)

    order = ["conv_id", F.col("turn").asc_nulls_first(), "tie", "turn_ref"]
    pieces = written(turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(multiplied, _PIECES),
                     "turn-products")
    ends = pieces.groupBy("conv_id", "range").agg(F.max("at").alias("n"), F.max_by("product", "at").alias("product"))
    # At most one conversation crosses each border between ranges.
    crossing = (ends.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("range", "n", "product"))).alias("parts"))
                .where(F.size("parts") > 1).collect())
    before: dict[tuple[int, int], tuple[int, int]] = {}
    for row in crossing:
        n, product = 0, 0
        for part in row.parts:
            before[row.conv_id, part["range"]] = n, product
            n, product = n + part["n"], (product * pow(multiplier, part["n"], modulus) + part["product"]) % modulus

    def continued(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, part, at, product in zip(batch["conv_id"], batch["range"], batch["at"], batch["product"], strict=True):
                n, earlier = before.get((conv_id, part), (0, 0))
                rows.append((at + n, (earlier * pow(multiplier, at, modulus) + product) % modulus if n else product))
            yield batch.assign(at=[r[0] for r in rows], product=[r[1] for r in rows])

    return pieces.mapInPandas(continued, _PIECES) if before else pieces


def _paths(pieces: DataFrame, head_id: Column, head_turns: Column, longest_head: int,
           multiplier: int, modulus: int) -> DataFrame:
    """Every node on the way of each conversation: ``conv_id, depth, node, parent, turn_ref, words, ends``."""
    inverse = pow(multiplier, -1, modulus)

    @F.pandas_udf("node long, parent long")
    def after_head(at: pd.Series, product: pd.Series, turn_ref: pd.Series, skipped: pd.Series,
                   skipped_product: pd.Series, head_product: pd.Series) -> pd.DataFrame:
        nodes = []
        for i, own, ref, h, cut, head in zip(at, product, turn_ref, skipped, skipped_product, head_product, strict=True):
            # The own turns after the skipped ones are own - cut * shift; the head stands before them.
            node = (own + (head - cut) * pow(multiplier, i - h, modulus)) % modulus
            nodes.append((node, (node - _turn_value(ref, modulus)) * inverse % modulus))
        return pd.DataFrame(nodes, columns=["node", "parent"])

    first = F.when(F.col("at") <= longest_head, F.struct("at", "product", "turn_ref", "words"))
    own = written(pieces.groupBy("conv_id").agg(
        F.max("at").alias("n_own"), F.array_sort(F.collect_list(first)).alias("first")), "conversations")
    lenders = own.select(F.col("conv_id").alias("head_id"), F.col("first").alias("lent"))
    joined = (own.withColumn("head_id", head_id).withColumn("skipped", head_turns.cast("int")).join(lenders, "head_id", "left")
              .withColumn("head", F.coalesce(F.slice("lent", 1, F.col("skipped")), F.slice("first", 1, 0))))
    joined = written(joined.select(
        "conv_id", "n_own", "skipped", "head", F.size("head").alias("n_head"),
        F.coalesce(F.get("first", F.col("skipped") - 1)["product"], F.lit(0)).alias("skipped_product"),
        F.coalesce(F.get("head", F.size("head") - 1)["product"], F.lit(0)).alias("head_product")), "heads")

    only_head = F.col("n_own") <= F.col("skipped")
    roots = joined.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("node"),
                          F.lit(None).cast("long").alias("parent"), F.lit(None).cast("binary").alias("turn_ref"),
                          F.lit(0).cast("long").alias("words"), (only_head & (F.col("n_head") == 0)).alias("ends"))
    turn = F.col("turn")
    before = F.get("head", turn["at"].cast("int") - 2)["product"]
    heads = (joined.select("*", F.explode("head").alias("turn"))
             .select("conv_id", turn["at"].alias("depth"), turn["product"].alias("node"),
                     F.coalesce(before, F.lit(0)).alias("parent"),
                     turn["turn_ref"].alias("turn_ref"), turn["words"].alias("words"),
                     (only_head & (turn["at"] == F.col("n_head"))).alias("ends")))
    tails = (pieces.join(joined.drop("head"), "conv_id").where(F.col("at") > F.col("skipped"))
             .withColumn("made", after_head("at", "product", "turn_ref", "skipped", "skipped_product", "head_product"))
             .select("conv_id", (F.col("n_head") + F.col("at") - F.col("skipped")).alias("depth"), "made.node", "made.parent",
                     "turn_ref", "words", (F.col("at") == F.col("n_own")).alias("ends")))
    paths = written(roots.unionByName(heads).unionByName(tails), "paths")
    discard(own, joined)
    return paths


def _digests_of_ends(paths: DataFrame) -> DataFrame:
    """``depth, node, ends_sha256`` of the ids of the conversations that end at a node, in order.

    SHA-256 reads its input from beginning to end, so one task goes through the ids of
    a node. They come joined in runs, and no more than one run is held at a time.
    """
    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, digest = None, None
        for batch in batches:
            done = []
            for depth, node, ids in zip(batch["depth"], batch["node"], batch["ids"], strict=True):
                if (depth, node) == here:
                    digest.update(b",")
                else:
                    if here:
                        done.append((*here, digest.hexdigest()))
                    here, digest = (depth, node), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["depth", "node", "ends_sha256"])
        if here:
            yield pd.DataFrame([(*here, digest.hexdigest())], columns=["depth", "node", "ends_sha256"])

    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    runs = (paths.where("ends").groupBy("depth", "node", F.floor(F.col("conv_id") / IDS_IN_A_RUN).alias("run"))
            .agg(F.array_join(ids, ",").alias("ids")))
    return (runs.repartition("depth", "node").sortWithinPartitions("depth", "node", "run")
            .mapInPandas(digested, "depth long, node long, ends_sha256 string"))


def conversation_trie(conversations: DataFrame, head_id: Column | None = None, head_turns: Column | None = None,
                      longest_head: int = 3, modulus: int = MODULUS) -> DataFrame:
    """One row for each distinct beginning of the ``conversations`` (``conv_id, turn, role, text``).

    ``head_id`` and ``head_turns``, both of ``conv_id``, say whose first turns take the
    place of a conversation's own first ones, and how many (``longest_head`` at most). A
    shorter lender gives all it has, a missing one nothing. Without them, conversations
    stay as they are.

    A node is known by ``conv_id``, its smallest member, and ``depth``, its number of turns:

    * ``parent_conv_id``: the same of the beginning that is one turn shorter; null at the root;
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that begin so, nodes one turn
      longer, and childless nodes below it (itself, if it is one);
    * ``saved_tokens``: words that need not be read again if each node below, and this one,
      is read once instead of once for each conversation;
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end here.

    Turns are ordered by ``turn``, nulls first; equal numbers in an order that depends on role
    and text only. Repeated rows are turns of their own. Null roles and texts are empty. Rows
    without a ``conv_id`` are left out. No conversations give no rows, not even a root. Other
    columns are ignored.
    """
    head_id = F.col("conv_id") if head_id is None else head_id
    head_turns = F.lit(0) if head_turns is None else head_turns
    turns, multiplier = written(stored_turns(conversations), "turns"), FIRST_MULTIPLIER % modulus
    while True:
        pieces = _products(turns, multiplier, modulus)
        paths = _paths(pieces, head_id, head_turns, longest_head, multiplier, modulus)
        nodes = written(paths.groupBy("depth", "node").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
            F.min("parent").alias("parent"), F.max("parent").alias("parent_too"),
            F.min("turn_ref").alias("turn_ref"), F.max("turn_ref").alias("turn_ref_too")), "nodes")
        if nodes.where("parent <> parent_too or turn_ref <> turn_ref_too").isEmpty():
            break
        discard(paths, nodes)
        multiplier = multiplier * FIRST_MULTIPLIER % modulus + 1
    discard(turns)

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    placed = written(nodes.select("depth", "node", "conv_id", "n_convs", "parent",
                                  ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
                     .join(parents, ["depth", "parent"], "left"), "placed-nodes")
    children = (placed.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    placed = written(placed.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]), "counted-nodes")
    # A conversation that is the smallest at a node is so at all later nodes of its way. What these save is
    # thus counted once for each conversation, and a node adds up its members: no walk from level to level.
    ways = placed.groupBy("conv_id").agg(F.sum("saved").alias("way_saved"),
                                         F.count(F.when(F.col("n_children") == 0, 1)).alias("way_leaves"))
    below = (paths.select("conv_id", "depth", "node").join(written(ways, "ways"), "conv_id")
             .groupBy("depth", "node").agg(F.sum("way_saved").alias("below_saved"), F.sum("way_leaves").alias("n_leaves")))
    return (running_sum_before(placed, ["conv_id"], "depth", "saved", "saved_above")
            .join(below, ["depth", "node"]).join(_digests_of_ends(paths), ["depth", "node"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("below_saved") - F.col("saved_above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def shared_beginnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of all conversations, where up to three first turns come from the first of each twenty."""
    conv_id = F.col("conv_id")
    return conversation_trie(read_table(spark, tables_dir, "conversations"), conv_id - conv_id % 20,
                             F.crc32(conv_id.cast("string").cast("binary")) % 4)
