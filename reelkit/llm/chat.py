"""Formatting conversations as prefix trees of tokens.

Conversations that begin with the same turns share them. They are sorted by
their turns, so those with a common beginning are neighbours, and written
depth-first: a conversation adds only the turns in which it differs from the
one before. Each turn carries the position of its first token counted from
the start of its conversation, and the intervals of the turns before it, the
only ones it may attend to. A tree is closed when it is full and the next one
starts with a whole conversation, so memory stays bounded and a beginning
that very many conversations share is spread over many tasks.

A turn reads ``<turn>role<text>text</turn>``. Inside roles and texts a
backslash goes before every backslash and every control string.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm import tokens

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
#: Only texts of this role are learned from.
LEARNED = "assistant"
#: Tokens of a tree, and tokens of all its conversations, before it is closed.
TREE, SPELLED = 4096, 65536

_CONTROL = re.compile(r"\\|<(?=turn>|text>|/turn>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_PART = re.compile(rf"\\.|{TURN}|{TEXT}|{END}|[^\\<]+|<", re.DOTALL)

_TREES = ("ids array<int>, turns array<struct<start:int,end:int,position:int,learn_from:int,"
          "learn_to:int,before:array<struct<start:int,end:int>>>>, "
          "conversations array<struct<key:{key},last:int>>")


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(formatted: str) -> list[dict[str, str]]:
    """The turns of a formatted conversation."""
    turns, part = [], {}
    for piece in _PART.findall(formatted):
        if piece == TURN:
            part = {"role": [], "text": []}
            into = part["role"]
        elif piece == TEXT:
            into = part["text"]
        elif piece == END:
            turns.append({k: unescape("".join(v)) for k, v in part.items()})
        else:
            into.append(piece)
    return turns


class _Tree:
    """One tree while it is written."""

    def __init__(self, encoding):
        self.encode = partial(tokens.encode, encoding)
        self.ids, self.turns, self.conversations, self.spelled = [], [], [], 0
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, key, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while (shared < min(len(turns), len(self.path))
               and self.path[shared][0] == turns[shared]):
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            self._turn(role, text)
        last = self.turns[self.path[-1][1]]
        self.spelled += last["position"] + last["end"] - last["start"]
        self.conversations.append({"key": key, "last": self.path[-1][1]})

    def _turn(self, role: str, text: str) -> None:
        before, position = [], 0
        if self.path:
            parent = self.turns[self.path[-1][1]]
            before, position = list(parent["before"]), parent["position"]
            position += parent["end"] - parent["start"]
            if before and before[-1]["end"] == parent["start"]:
                before[-1] = {"start": before[-1]["start"], "end": parent["end"]}
            else:
                before.append({"start": parent["start"], "end": parent["end"]})
        start = len(self.ids)
        self.ids += self.encode(TURN + escape(role) + TEXT)
        learn_from = len(self.ids)
        self.ids += self.encode(escape(text))
        learn_to = len(self.ids) if role == LEARNED else learn_from
        self.ids += self.encode(END)
        self.path.append(((role, text), len(self.turns)))
        self.turns.append({"start": start, "end": len(self.ids), "position": position,
                           "learn_from": learn_from, "learn_to": learn_to, "before": before})

    def row(self) -> dict:
        return {"ids": self.ids, "turns": self.turns, "conversations": self.conversations}


def trees(conversations: DataFrame, ranks: str, key: str = "conv_id", turn: str = "turn",
          role: str = "role", text: str = "text") -> DataFrame:
    """Prefix trees of all conversations, one row each: token ``ids``; ``turns``
    with their place (start, end), first ``position``, learned part
    (learn_from, learn_to) and the intervals ``before`` them; and for each of
    the ``conversations`` its key and ``last`` turn.

    A conversation is the rows with one key, in the order of turn, role and
    text; repeated rows are repeated turns, and null roles and texts are
    empty. Rows with a null key are one conversation. An empty table gives no
    tree. Other columns are not read. One conversation must fit in memory.
    """
    schema = _TREES.format(key=conversations.schema[key].dataType.simpleString())
    empty = F.lit("")
    whole = (conversations.select(
                 F.col(key).alias("key"), F.struct(
                     F.col(turn).alias("turn"), F.coalesce(role, empty).alias("role"),
                     F.coalesce(text, empty).alias("text")).alias("t"))
             .groupBy("key").agg(F.array_sort(F.collect_list("t")).alias("t"))
             .select("key", F.transform("t", lambda t: F.xxhash64(t["role"], t["text"])).alias("path"),
                     F.col("t.role").alias("roles"), F.col("t.text").alias("texts")))
    by = ["path", "key"]

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokens.load(ranks)
        tree = _Tree(encoding)
        for batch in batches:
            made = _arrow_schema(batch.schema.field("key").type)
            for row in batch.to_pylist():
                if len(tree.ids) >= TREE or tree.spelled >= SPELLED:
                    yield pa.RecordBatch.from_pylist([tree.row()], made)
                    tree = _Tree(encoding)
                tree.add(row["key"], list(zip(row["roles"], row["texts"])))
        if tree.conversations:
            yield pa.RecordBatch.from_pylist([tree.row()], made)

    return whole.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(write, schema)


def _arrow_schema(key: pa.DataType) -> pa.Schema:
    whole = pa.int32()
    interval = pa.struct([("start", whole), ("end", whole)])
    turn = pa.struct([(n, whole) for n in ("start", "end", "position", "learn_from", "learn_to")]
                     + [("before", pa.list_(interval))])
    return pa.schema([("ids", pa.list_(whole)), ("turns", pa.list_(turn)),
                      ("conversations", pa.list_(pa.struct([("key", key), ("last", whole)])))])


def read(formatted: DataFrame, ranks: str, key: str, kind: str = "bigint") -> DataFrame:
    """Every conversation of ``trees`` again: its key, of SQL type ``kind``; the
    ``formatted`` text that its last turn sees, itself included; the ``turns``
    parsed from it; and ``learned``, all text under the loss, unescaped."""
    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = tokens.load(ranks).decode_bytes
        for batch in batches:
            for i in range(batch.num_rows):
                tree = batch.slice(i, 1).to_pylist()[0]
                by_start = {t["start"]: t for t in tree["turns"]}
                rows = []
                for c in tree["conversations"]:
                    last, seen, learned = tree["turns"][c["last"]], [], []
                    for part in [*last["before"], last]:
                        seen += tree["ids"][part["start"]:part["end"]]
                        at = part["start"]
                        while at < part["end"]:
                            turn = by_start[at]
                            learned += tree["ids"][turn["learn_from"]:turn["learn_to"]]
                            at = turn["end"]
                    text = decode(seen).decode()
                    rows.append({key: c["key"], "formatted": text, "turns": parse(text),
                                 "learned": unescape(decode(learned).decode())})
                turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
                keys = batch.schema.field("conversations").type.value_type.field("key").type
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    (key, keys), ("formatted", pa.string()), ("turns", turns),
                    ("learned", pa.string())]))

    return formatted.mapInArrow(spell, f"{key} {kind}, formatted string, "
                                "turns array<struct<role:string,text:string>>, learned string")
