"""Chat conversations as packed training sequences in which shared turns stand once.

Conversations that begin with the same turns form a prefix tree. Sorted by their turns, they come in the
tree's depth-first order, so a task walks over them once and writes only the turns that the
conversation before did not have. Each turn is a segment of the pack, with

* ``position``, the position id of its first token: where it stands in its own conversation;
* ``visible``, the intervals of the pack that hold its ancestors: what its tokens may attend to, besides
  those before them in the segment;
* ``loss``, the interval of its text if an assistant says it: what the model learns to say.

Tokens are characters here; a pack has about ``size`` of them. A conversation that does not fit begins a
new pack and repeats the turns that it shares, so a first turn that a third of all conversations share
is spread over many packs and tasks, and repeated once in each.

The template marks turns with control strings. Where a role or a text holds the beginning of one, it is
escaped by a backslash, and every text can be read back as it was.

A conversation's rows are taken by turn, null turns first, ties by role and text; repeated rows all count. A null
role or text counts as empty. Rows without a conversation id are conversations of one turn. A conversation
is never split, so it has to fit into a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 1 << 18
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
LEARNED = "assistant"

INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
SEGMENT = pa.struct([
    ("start", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()), ("position", pa.int32()),
    ("visible", pa.list_(INTERVAL)), ("loss", INTERVAL),
])
PACK_SCHEMA = (
    "text string, segments array<struct<start: int, end: int, parent: int, position: int, "
    "visible: array<struct<start: int, end: int>>, loss: struct<start: int, end: int>>>, "
    "conversations array<struct<id: {kind}, last: int>>"
)


def escape(text: Column) -> Column:
    """Put a backslash into everything that looks like the beginning of a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """Take out the backslash that ``escape`` put in."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Pack:
    """One packed sequence while it is written; ``path`` holds the turns and segments of the latest conversation."""

    def __init__(self):
        self.text, self.length, self.segments, self.conversations, self.path = [], 0, [], [], []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the latest conversation has in common with ``turns``."""
        count = 0
        for (known, _), turn in zip(self.path, turns):
            if known != turn:
                break
            count += 1
        return count

    def add(self, conversation: object, turns: list[tuple[str, str]]) -> None:
        """Write the turns that are new, below those that the latest conversation shares."""
        del self.path[self.shared(turns) :]
        for role, text in turns[len(self.path) :]:
            head, parent = f"{OPEN}{role}\n", self.path[-1][1] if self.path else -1
            start, said = self.length, self.length + len(head)
            self.length = said + len(text) + len(CLOSE)
            self.text += head, text, CLOSE
            above, visible = (self.segments[parent], []) if self.path else (None, [])
            if above:
                visible = [*above["visible"], {"start": above["start"], "end": above["end"]}]
                if len(visible) > 1 and visible[-2]["end"] == visible[-1]["start"]:
                    visible[-2:] = [{"start": visible[-2]["start"], "end": visible[-1]["end"]}]
            self.path.append(((role, text), len(self.segments)))
            self.segments.append({
                "start": start, "end": self.length, "parent": parent, "visible": visible,
                "position": above["position"] + above["end"] - above["start"] if above else 0,
                "loss": {"start": said, "end": said + len(text)} if role == LEARNED else None,
            })
        self.conversations.append({"id": conversation, "last": self.path[-1][1]})

    def row(self, kind: pa.DataType) -> pa.RecordBatch:
        """The pack as one row."""
        members = pa.list_(pa.struct([("id", kind), ("last", pa.int32())]))
        return pa.RecordBatch.from_arrays(
            [pa.array(["".join(self.text)]), pa.array([self.segments], pa.list_(SEGMENT)), pa.array([self.conversations], members)],
            names=["text", "segments", "conversations"])


def whole(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation: id, ``turns`` with escaped texts in order, and ``path``, the hashes they sort by."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col)]
    # A line feed would end the role, so it gets an escape of its own.
    role = F.replace(F.replace(escape(said[0]), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), escape(said[1]).alias("text"))
    named = rows.filter(F.col(conv_col).isNotNull()).groupBy(F.col(conv_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    nameless = rows.filter(F.col(conv_col).isNull()).select(F.col(conv_col).alias("id"), F.array(turn).alias("turns"))
    both = named.unionByName(nameless)
    return both.select("id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"),
                       F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path"))


def pack(rows: DataFrame, size: int = SIZE, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
         text_col: str = "text") -> DataFrame:
    """Packs of all conversations: ``text``, ``segments`` and ``conversations``, each with its last segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, kind = Pack(), None
        for batch in batches:
            kind = batch.schema.field("id").type
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for conversation, turns in zip(part.column("id").to_pylist(), part.column("turns").to_pylist()):
                    turns = [(t["role"], t["text"]) for t in turns]
                    new = sum(len(role) + len(text) for role, text in turns[now.shared(turns) :])
                    if now.conversations and (now.length + new > size or len(now.conversations) >= size // 16):
                        yield now.row(kind)
                        now = Pack()
                    now.add(conversation, turns)
        if now.conversations:
            yield now.row(kind)

    ready = whole(rows, conv_col, turn_col, role_col, text_col)
    # The id comes last, so that even one conversation repeated very often is spread over tasks.
    ordered = ready.repartitionByRange("path", "id").sortWithinPartitions("path", "id").select("id", "turns")
    return ordered.mapInArrow(run, PACK_SCHEMA.format(kind=ready.schema["id"].dataType.simpleString()))


def unpack(packs: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Read every conversation back: its id, ``turns`` (role, text), ``learned``, the texts under the loss, and ``length``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.schema.field("conversations").type.value_type.field("id").type
            for row in range(batch.num_rows):
                text, segments, members = (batch.column(c)[row].as_py() for c in ("text", "segments", "conversations"))
                read, out, held = [], [], 0
                for s in segments:
                    role, _, said = text[s["start"] + len(OPEN) : s["end"] - len(CLOSE)].partition("\n")
                    role = unescape(role.replace("%0A", "\n").replace("%25", "%"))
                    loss = unescape(text[s["loss"]["start"] : s["loss"]["end"]]) if s["loss"] else None
                    read.append(({"role": role, "text": unescape(said)}, loss))
                for member in members:
                    path, at = [], member["last"]
                    while at >= 0:
                        path.append(read[at])
                        at = segments[at]["parent"]
                    last, path = segments[member["last"]], path[::-1]
                    length = last["position"] + last["end"] - last["start"]
                    out.append((member["id"], [turn for turn, _ in path], [loss for _, loss in path if loss is not None], length))
                    held += length
                    if held > SIZE:
                        yield rows_of(out, kind)
                        out, held = [], 0
                if out:
                    yield rows_of(out, kind)

    def rows_of(out: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = kind, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.list_(pa.string()), pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["id", "turns", "learned", "length"])

    kind = packs.schema["conversations"].dataType.elementType["id"].dataType.simpleString()
    schema = f"id {kind}, turns array<struct<role: string, text: string>>, learned array<string>, length long"
    return packs.mapInArrow(run, schema).withColumnRenamed("id", conv_col)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Pack all conversations, read them back, and digest what each says and what the model learns from it."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return unpack(pack(rows)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("length").alias("formatted_chars"),
    )
