"""The trie of all beginnings that conversations share, with what sharing them saves.

Training on a conversation repeats the work on every turn that it shares with
others. The trie has one node for each different beginning, so it tells how
much a run saves that works on each only once.

It is built from its deepest level up. At each depth the conversations that end
there join the nodes that are left from the level below; rows with the same
beginning become one node; then every node loses its last turn and counts as a
child one level higher. Counts, leaves and savings of whole subtrees are summed
on the way, so no level is looked at twice.

Conversations are sorted by their turns and cut into ranges, so a beginning
lies within one range unless the first or the last conversation of a range has
it. Each task peels its own range and hands the unfinished nodes on those two
paths to a last, small pass.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.joins import lookup
from claimscope.llm.words import word_count

_SUMS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = pa.schema(
    [
        ("node", pa.binary()), ("parent", pa.binary()), ("parent_conv_id", pa.int64()),
        ("open_path", pa.list_(pa.binary())), ("open_words", pa.list_(pa.int64())),
        *((c, pa.int64()) for c in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")),
    ]
)
_NODE_DDL = (
    "node binary, parent binary, parent_conv_id long, open_path array<binary>, open_words array<long>, "
    "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
)
_ROOT = b""


def turn_keys(turns: Column) -> Column:
    """For an array of (role, text) turns the digest and the number of words of each; null role or text is empty."""
    def key(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
        return F.struct(digest.alias("digest"), word_count(text).alias("words"))

    return F.transform(F.coalesce(turns, F.array()), key)


def _paths(digests: list[bytes]) -> list[bytes]:
    """An id for each beginning of a conversation, the empty one first."""
    path = [_ROOT]
    for digest in digests:
        path.append(hashlib.md5(path[-1] + digest).digest())
    return path


def peel(items: Iterable[tuple], open_nodes: set[bytes]) -> Iterator[dict]:
    """Trie nodes from the deepest level up.

    items: (path, words, conv_id, n_convs, n_children, n_leaves, saved_tokens),
    where the path holds the ids of all beginnings and words the size of each
    one's last turn. Nodes in `open_nodes` come out unfinished, with the sums
    over their finished children and the path that another call needs; what
    lies above an open node must be open too.
    """
    ending = defaultdict(list)
    for item in items:
        ending[len(item[0]) - 1].append((*item, None))
    surviving: list[tuple] = []
    for depth in range(max(ending, default=-1), -1, -1):
        nodes: dict[bytes, list] = {}
        children = defaultdict(list)
        for path, words, conv_id, *sums, child in ending.pop(depth, []) + surviving:
            found = nodes.setdefault(path[depth], [path, words, conv_id, 0, 0, 0, 0])
            found[2] = min(found[2], conv_id)
            for i, value in enumerate(sums, start=3):
                found[i] += value
            if child:
                children[path[depth]].append(child)
        surviving = []
        for node, (path, words, conv_id, n_convs, n_children, n_leaves, saved) in nodes.items():
            is_open = node in open_nodes
            for child in children[node]:
                yield child if is_open else child | {"parent_conv_id": conv_id}
            if not is_open:
                n_leaves = n_leaves if n_children else 1
                saved += (n_convs - 1) * words[depth]
            row = {
                "node": node, "parent": path[depth - 1] if depth else None, "conv_id": conv_id, "depth": depth,
                "n_convs": n_convs, "n_children": n_children, "n_leaves": n_leaves, "saved_tokens": saved,
            }
            if is_open:
                yield row | {"open_path": path[: depth + 1], "open_words": words[: depth + 1]}
            elif depth:
                surviving.append((path, words, conv_id, n_convs, 1, n_leaves, saved, row))
            else:
                yield row


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, schema=_NODE)


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a sorted range of different conversations; those of its first and last one stay open."""
    items = []
    for batch in batches:
        for digests, words, conv_id, n_convs in zip(*(c.to_pylist() for c in batch.columns)):
            items.append((_paths(digests), [0, *words], conv_id, n_convs, 0, 0, 0))
    if items:
        yield from _batches(peel(items, {*items[0][0], *items[-1][0]}))


def _peel_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The finished nodes on the paths that the ranges left open."""
    yield from _batches(peel((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), set()))


def _id_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows with the ids of each node joined by commas, many to a row."""
    for batch in batches:
        nodes, ids = (c.to_pylist() for c in batch.columns)
        runs = [[i for i, _ in run] for _, run in groupby(enumerate(nodes), key=itemgetter(1))]
        yield pa.RecordBatch.from_pydict(
            {
                "node": [nodes[run[0]] for run in runs],
                "first_id": [ids[run[0]] for run in runs],
                "ids": [",".join(str(ids[i]) for i in run) for run in runs],
            }
        )


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for node, texts in groupby(rows, key=itemgetter(0)):
        digest = hashlib.sha256(next(texts)[1].encode())
        for _, text in texts:
            digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def _member_digests(members: DataFrame) -> DataFrame:
    """(node, ends_sha256) over the sorted ids of the conversations that end at a node.

    Ids are joined to texts in ranges first, so the task that hashes a node with
    very many of them reads few rows and keeps none.
    """
    texts = (
        members.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
        .mapInArrow(_id_texts, "node binary, first_id long, ids string")
    )
    return (
        texts.repartition("node").sortWithinPartitions("node", "first_id").select("node", "ids")
        .mapInArrow(_id_digests, "node binary, ends_sha256 string")
    )


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every different beginning of the conversations (conv_id, turns), the empty one included.

    turns is an array of (role, text) structs in order. A node is named by the
    smallest conv_id among its members, the conversations that begin so, and by
    its depth in turns. The columns: parent_conv_id, the parent's name (null for
    the root); n_convs, its members; n_children; n_leaves, nodes without
    children in its subtree, itself included; saved_tokens, the words that need
    no second reading if every beginning in the subtree is read once; and
    ends_sha256, a digest of the ascending ids of the conversations that end
    here, joined by commas.

    A null or empty turns is a conversation without turns, a member of the root
    alone; a null role or text is empty. Rows without conv_id name no node and
    are left out. An empty table gives no rows; other columns are ignored.
    """
    keyed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn_keys(F.col("turns")).alias("keys"))
    roll = F.aggregate("keys", F.lit(_ROOT), lambda node, key: F.unhex(F.md5(F.concat(node, key["digest"]))))
    members = keyed.select("conv_id", roll.alias("node"), F.col("keys.digest").alias("digests"), F.col("keys.words").alias("words")).checkpoint()
    # Copies meet here, before any of them is sorted.
    different = members.groupBy("node").agg(
        F.first("digests").alias("digests"), F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    peeled = (
        different.select("digests", "words", "conv_id", "n_convs")
        .repartitionByRange("digests").sortWithinPartitions("digests")
        .mapInArrow(_peel_range, _NODE_DDL)
        .checkpoint()
    )
    # At most two paths for each range, whatever the number of conversations.
    left_open = peeled.where("open_path is not null").select("open_path", "open_words", *_SUMS)
    top = left_open.coalesce(1).mapInArrow(_peel_open, _NODE_DDL).checkpoint()
    parents = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("open_parent"))
    nodes = peeled.where("open_path is null").join(lookup(parents), "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "open_parent")
    )
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return (
        nodes.select(columns).unionByName(top.select(columns))
        .join(_member_digests(members.select("node", "conv_id")), "node", "left")
        .select(*columns[1:], F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )
