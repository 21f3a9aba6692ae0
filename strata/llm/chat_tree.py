"""Chat conversations as prefix trees.

Conversations that begin with the same turns share them: a tree has one node per turn, its
tokens are written once in depth-first order, and every token carries the position it has within
its own conversation. A node names the token ranges of its ancestors, so a model can be trained
on a whole tree with each branch attending only to its own history.

A turn is written as ``<turn>role``, a line feed, the text and ``</turn>``. Where a text itself
holds ``<turn>`` or ``</turn>``, a backslash is put after the ``<``; reading takes it out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.byte_bpe import codec, ranks_path
from strata.llm.shared import new_work_folder, through_file

TREE_CHARS = 4 << 20
SEQUENCE_TOKENS = 8192
CONTROL = re.compile(r"<(\\*)(/?turn>)")
ESCAPED = re.compile(r"<\\(\\*)(/?turn>)")
TURN = re.compile(r"<turn>(.*?)\n(.*?)</turn>\n", re.DOTALL)
SPAN = "struct<start:int,end:int>"
SEQUENCES = (
    "tree long, token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    f"nodes array<struct<start:int,end:int,ancestors:array<{SPAN}>>>, leaves array<struct<path_id:string,node:int>>")
READ_BACK = ("path_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


def escape(text: str) -> str:
    return CONTROL.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1\2", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """conv_id, path_id and turns (role, text) in turn order; equal conversations have equal path ids."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
        .select("conv_id", F.sha2(F.to_json("turns"), 256).alias("path_id"), "turns"))


def _share(size: Column, limit: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(size / limit))


def _trees(paths: DataFrame, tree_chars: int) -> DataFrame:
    """Distinct paths with the tree that each belongs to.

    A tree holds the paths of one first turn. Where those exceed ``tree_chars``, they are divided by
    their second turn, and where a second turn is still too common, by the whole path.
    """
    one = paths.dropDuplicates(["path_id"]).select(
        "path_id", "turns", F.xxhash64(F.element_at("turns", 1)).alias("first"),
        F.xxhash64(F.slice("turns", 1, 2)).alias("second"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + F.length(t["text"]) + 16).alias("chars"))
    seconds = one.groupBy("first", "second").agg(F.sum("chars").alias("chars"))
    firsts = seconds.groupBy("first").agg(F.sum("chars").alias("all_chars"))
    sizes = seconds.join(firsts, "first").select(
        "first", "second", _share(F.col("all_chars"), tree_chars).alias("by_second"), _share(F.col("chars"), tree_chars).alias("by_path"))
    return one.join(sizes, ["first", "second"]).select(
        "path_id", "turns",
        F.xxhash64("first", F.pmod("second", "by_second"), F.when(F.col("by_path") > 1, F.struct(
            "second", F.pmod(F.xxhash64("path_id"), "by_path").alias("part")))).alias("tree"))


class _Sequence:
    """Tokens of one training sequence and the branch that was written last."""

    def __init__(self) -> None:
        self.ids, self.positions, self.loss = [], [], []
        self.nodes, self.leaves, self.branch = [], [], []

    def add(self, path_id: str, turns: list[tuple[str, str]], shared: int, encoded: list[tuple[np.ndarray, np.ndarray]]) -> None:
        del self.branch[shared:]
        depth = sum(self.nodes[n]["end"] - self.nodes[n]["start"] for _, n in self.branch)
        for turn, (ids, loss) in zip(turns[shared:], encoded):
            start = len(self.ids)
            spans: list[dict[str, int]] = []
            for _, n in self.branch:
                node = self.nodes[n]
                if spans and spans[-1]["end"] == node["start"]:
                    spans[-1]["end"] = node["end"]
                else:
                    spans.append({"start": node["start"], "end": node["end"]})
            self.branch.append((turn, len(self.nodes)))
            self.nodes.append({"start": start, "end": start + len(ids), "ancestors": spans})
            self.ids += ids.tolist()
            self.loss += loss.tolist()
            self.positions += range(depth, depth + len(ids))
            depth += len(ids)
        self.leaves.append({"path_id": path_id, "node": self.branch[-1][1]})

    def row(self, tree: int) -> dict:
        return {"tree": tree, "token_ids": self.ids, "position_ids": self.positions, "loss_mask": self.loss,
                "nodes": self.nodes, "leaves": self.leaves}


def _shared_turns(branch: list, turns: list) -> int:
    n = 0
    while n < min(len(branch), len(turns)) and branch[n][0] == turns[n]:
        n += 1
    return n


def format_conversations(paths: DataFrame, ranks: str | None = None, tree_chars: int = TREE_CHARS,
                         sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training sequences (``SEQUENCES``) for the distinct conversations in ``paths``.

    A sequence holds whole conversations and starts anew, with the shared turns repeated, once it
    would pass ``sequence_tokens``. A conversation longer than that fits nowhere, so only what it adds
    to the turns it shares is counted, and these are not repeated for it. The loss mask covers the text
    of assistant turns, without their markup.
    """
    path = ranks or ranks_path()

    def encode(turn: tuple[str, str]) -> tuple[np.ndarray, np.ndarray]:
        role, text = turn
        parts = [codec(path).encode(p) for p in (f"<turn>{escape_role(role)}\n", escape(text), "</turn>\n")]
        return np.concatenate(parts), np.repeat([False, role == "assistant", False], [len(p) for p in parts])

    def write(key: tuple, table: pa.Table) -> pa.Table:
        rows = sorted(([(t["role"], t["text"]) for t in r["turns"]], r["path_id"]) for r in table.to_pylist())
        done, now = [], _Sequence()
        for turns, path_id in rows:
            shared = _shared_turns(now.branch, turns)
            new = [encode(t) for t in turns[shared:]]
            added = sum(len(ids) for ids, _ in new)
            common = sum(now.nodes[n]["end"] - now.nodes[n]["start"] for _, n in now.branch[:shared])
            if now.ids and len(now.ids) + added - (common if common + added > sequence_tokens else 0) > sequence_tokens:
                done.append(now)
                new = [encode(t) for t in turns[:shared]] + new
                shared, now = 0, _Sequence()
            now.add(path_id, turns, shared, new)
        return pa.Table.from_pylist([s.row(key[0].as_py()) for s in [*done, now]], ARROW)

    return _trees(paths, tree_chars).groupBy("tree").applyInArrow(write, SEQUENCES)


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
ARROW = pa.schema([
    ("tree", pa.int64()), ("token_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())),
    ("loss_mask", pa.list_(pa.bool_())),
    ("nodes", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("ancestors", pa.list_(_SPAN))]))),
    ("leaves", pa.list_(pa.struct([("path_id", pa.string()), ("node", pa.int32())])))])


def read_sequences(sequences: DataFrame, ranks: str | None = None) -> DataFrame:
    """What each conversation reads like from its tree: counts and digests of turns and of trained text."""
    path = ranks or ranks_path()

    def read(row: dict, leaf: dict) -> tuple:
        decode = codec(path).decode
        ids, loss = np.array(row["token_ids"], dtype=np.int64), np.array(row["loss_mask"], dtype=bool)
        node = row["nodes"][leaf["node"]]
        seen = np.concatenate([np.arange(s["start"], s["end"]) for s in [*node["ancestors"], node]])
        text = decode(ids[seen]).decode()
        turns = [(unescape_role(m[1]), unescape(m[2])) for m in TURN.finditer(text)]
        masked = loss[seen]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], masked, [False]]).astype(np.int8))).reshape(-1, 2)
        trained = "".join(unescape(decode(ids[seen[a:b]]).decode()) for a, b in edges)
        said = "".join(f"{role}\n{words}\n" for role, words in turns)
        return (leaf["path_id"], len(turns), hashlib.sha256(said.encode()).hexdigest(), len(trained),
                hashlib.sha256(trained.encode()).hexdigest(), len(text))

    names = [c.split()[0] for c in READ_BACK.split(", ")]

    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = [dict(zip(names, read(row, leaf))) for leaf in row["leaves"]]
                yield pa.RecordBatch.from_pylist(found)

    return sequences.mapInArrow(read_all, READ_BACK)


def conversation_digests(conversations: DataFrame, ranks: str | None = None) -> DataFrame:
    """Format all conversations and read each back: conv_id and the columns of ``READ_BACK``.

    Turns are ordered by ``turn`` (NULL first), ties by role and text; NULL role or text counts as
    empty. Repeated rows are turns of their own. Other columns are ignored, no rows give no rows.
    """
    folder = new_work_folder(conversations.sparkSession, "chat")
    paths = through_file(conversation_paths(conversations), f"{folder}/paths")
    sequences = format_conversations(paths, ranks)
    return paths.select("conv_id", "path_id").join(read_sequences(sequences, ranks), "path_id").select(
        "conv_id", *[c.split()[0] for c in READ_BACK.split(", ")][1:])
