"""Chat records of different layouts as training text with a loss mask.

Chat data comes as lists of messages, as prompt and response, as instruction and output, under
different names.  Each record's layout is told by a fingerprint: a hash of the nested field paths
that have a value in it.  The fingerprint selects a declarative mapping, which gives the record's
turns in one canonical form.  Everything is a Spark expression within the record's own row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triage.llm.tables import beside, free_name

TURNS = "array<struct<role:string,text:string>>"
#: A turn is START role SAYS text END.  All three begin in a way that escaped text never does.
START, SAYS, END = "<turn>", "<turn:says>", "</turn>\n"
ASSISTANT = "assistant"


@dataclass(frozen=True)
class MessageList:
    """A list of messages, each with a role and a text; ``roles`` renames roles."""

    column: str
    role: str = "role"
    text: str = "content"
    roles: dict[str, str] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        return [f"{self.column}[]"]

    @property
    def optional(self) -> list[str]:
        return [f"{self.column}[].{self.role}", f"{self.column}[].{self.text}"]

    def turns(self) -> Column:
        def role(message: Column) -> Column:
            renamed = F.lit(None).cast("string")
            for old, new in self.roles.items():
                renamed = F.when(message[self.role] == old, new).otherwise(renamed)
            return F.coalesce(renamed, message[self.role]) if self.roles else message[self.role]

        return F.transform(self.column, lambda m: _turn(role(m), m[self.text]))


@dataclass(frozen=True)
class TextFields:
    """One field per turn, as (role, column) in order.  The ``required`` ones have a value; others may be absent, with their turn."""

    fields: Sequence[tuple[str, str]]
    required: Sequence[str]

    @property
    def optional(self) -> list[str]:
        return [c for _, c in self.fields if c not in self.required]

    def turns(self) -> Column:
        given = F.array(*(F.when(F.col(c).isNotNull(), _turn(F.lit(role), F.col(c))) for role, c in self.fields))
        return F.filter(given, lambda t: t.isNotNull())


LAYOUTS = {
    "messages": MessageList("messages"),
    "shares": MessageList("conversations", "from", "value", {"human": "user", "gpt": ASSISTANT}),
    "prompt": TextFields([("system", "system"), ("user", "prompt"), (ASSISTANT, "response")], ["prompt", "response"]),
    "instruction": TextFields([("system", "system"), ("user", "instruction"), (ASSISTANT, "output")], ["instruction", "output"]),
}


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def field_paths(schema: T.StructType) -> dict[str, Column]:
    """Each nested field path of a schema with an expression that tells whether a record has a value there."""
    paths = {}
    for column in schema:
        kind, value = column.dataType, F.col(f"`{column.name}`")
        if isinstance(kind, T.ArrayType):
            paths[f"{column.name}[]"] = value.isNotNull()
            if isinstance(kind.elementType, T.StructType):
                for inner in kind.elementType.names:
                    paths[f"{column.name}[].{inner}"] = _any_has(value, inner)
        else:
            paths[column.name] = value.isNotNull()
    return paths


def _any_has(items: Column, name: str) -> Column:
    return F.exists(items, lambda item: item[name].isNotNull())


def _hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def canonical_turns(records: DataFrame, layouts: dict = LAYOUTS) -> DataFrame:
    """Adds the canonical ``turns`` of each record and the name of its ``layout``.

    Only paths that some layout names count for the fingerprint, so other columns don't matter.
    A record whose paths match no layout gets null in both columns and stays.  Null roles and
    texts of messages are empty.  Where two layouts match, the first one counts.  Input columns
    named ``turns`` or ``layout`` get ``input_`` before their name.
    """
    there = field_paths(records.schema)
    usable = {n: m for n, m in layouts.items() if set(m.required) <= set(there)
              and (isinstance(m, TextFields) or set(m.optional) <= set(there))}
    known = sorted({p for m in usable.values() for p in (*m.required, *m.optional) if p in there})
    names = {}
    for name, mapping in usable.items():
        optional = [p for p in mapping.optional if p in there]
        for n in range(len(optional) + 1):
            for some in combinations(optional, n):
                names.setdefault(tuple(sorted([*mapping.required, *some])), name)
    present = F.filter(F.array(*(F.when(there[p], p) for p in known)), lambda p: p.isNotNull()) if known else F.array().cast("array<string>")
    fingerprint, found = _hash(present), F.lit(None).cast("string")
    for name in usable:
        hashes = [_hash(F.array(*(F.lit(p) for p in paths))) for paths, n in names.items() if n == name]
        if hashes:
            found = F.when(fingerprint.isin(hashes), name).otherwise(found)
    name_column = free_name(records, "_layout")
    chosen = F.lit(None).cast(TURNS)
    for name, mapping in usable.items():
        lacking = isinstance(mapping, TextFields) and [c for c in mapping.optional if c not in there]
        mapping = TextFields([f for f in mapping.fields if f[1] not in lacking], mapping.required) if lacking else mapping
        chosen = F.when(F.col(name_column) == name, mapping.turns()).otherwise(chosen)
    named = records.withColumn(name_column, found)
    return beside(named, {"turns": chosen, "layout": F.col(name_column)}).drop(name_column)


# ---------------------------------------------------------------- template

def escape(text: Column) -> Column:
    """Text in which no marker of the template occurs; ``unescape`` gives it back."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("<turn"), F.lit("<\\turn")), F.lit("</turn"), F.lit("<\\/turn"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def segments(turns: Column) -> Column:
    """The formatted chat in pieces (text, loss); their texts joined are the formatted chat.

    A model is to learn the pieces with ``loss``: the assistant's texts, without markers.
    """
    pieces = F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(START), escape(t["role"]), F.lit(SAYS)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == ASSISTANT).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))))
    return F.flatten(pieces)


def joined(pieces: Column) -> Column:
    """The text of all pieces."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned_text(pieces: Column) -> Column:
    """What the loss mask covers, as the assistant said it."""
    return unescape(joined(F.filter(pieces, lambda p: p["loss"])))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat."""
    # What follows the last END is empty.
    chunks = F.filter(F.split(formatted, END), lambda c: c != "")
    parts = F.transform(chunks, lambda c: F.split(c, SAYS, 2))
    return F.transform(parts, lambda p: F.struct(unescape(F.substr(p[0], F.lit(len(START) + 1))).alias("role"), unescape(p[1]).alias("text")))


def format_chats(records: DataFrame, layouts: dict = LAYOUTS) -> DataFrame:
    """Records with their ``turns``, ``layout`` and formatted ``segments``; a chat without turns has no segments."""
    return beside(canonical_turns(records, layouts), {"segments": segments(F.col("turns"))})
