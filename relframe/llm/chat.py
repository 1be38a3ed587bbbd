"""Conversations in many layouts as one chat format with a loss mask.

Which layout a record has is told by a fingerprint: a hash of the paths of the fields it
fills, nested ones included.  Each fingerprint selects a declarative mapping of those fields
to turns.  Tables with one row per turn are grouped first.

A record may fill fields of several layouts.  A list of turns is preferred over single
fields, which usually repeat a part of it; only a system text is put before the list, unless
the list holds it.  Single fields of several layouts are all taken, by their roles.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Control strings of this and other
common templates inside a role or text get a backslash after their first character, and one
more if they had some, so no text can pass for a control string and reading gives back every
character.  The loss mask covers the texts of assistant turns.

Null texts and roles count as empty.  A record that fits no mapping has no turns.  Turns of
one number are ordered by role, then text, and repeated rows are kept.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role: string, text: string>>"
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


@dataclass(frozen=True)
class Layout:
    """``turns`` names, per turn, its role and the fields that make up its text.  With
    ``each``, the turns are the elements of that list and the role is a field too."""

    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str | None = None

    @property
    def paths(self) -> list[str]:
        if self.each:
            role, (text,) = self.turns[0]
            return [f"{self.each}.{role}", f"{self.each}.{text}"]
        return [name for _, names in self.turns for name in names]


LAYOUTS = (
    Layout((("role", ("content",)),), each="messages"),
    Layout((("from", ("value",)),), each="conversations"),
    Layout((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout((("user", ("question",)), ("assistant", ("answer",)))),
    Layout((("user", ("instruction", "input")), ("assistant", ("output",)))),
    # Fields of several of the above.
    Layout((("system", ("system",)), ("user", ("prompt", "question", "instruction", "input")),
            ("assistant", ("response", "completion", "answer", "output")))),
)
SYSTEM = "system"
# Tables with one row per turn: the fields of its number, role and text.
ROW_LAYOUTS = (("turn", "role", "text"), ("position", "from", "value"))
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(schema: T.DataType, before: str = "") -> list[str]:
    """Dotted paths of all leaves of a schema; lists add no step of their own."""
    while isinstance(schema, T.ArrayType):
        schema = schema.elementType
    if not isinstance(schema, T.StructType):
        return [before[:-1]]
    return [p for f in schema.fields for p in field_paths(f.dataType, f"{before}{f.name}.")]


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _filled(path: str) -> Column:
    head, _, inner = path.partition(".")
    if not inner:
        return F.col(head).isNotNull()
    return F.coalesce(F.exists(head, lambda e: e[inner].isNotNull()), F.lit(False))


def _turns(layout: Layout, system: bool = False) -> Column:
    """The turns of a record; with ``system``, that field's text comes before a list."""
    if layout.each:
        role, (text,) = layout.turns[0]
        turns = F.transform(layout.each, lambda e: _turn(e[role], e[text]))
        if not system:
            return turns
        first = _turn(F.lit(SYSTEM), F.col(SYSTEM))
        return F.when(F.exists(turns, lambda t: t == first), turns).otherwise(F.concat(F.array(first), turns))
    filled = [F.when(F.coalesce(*map(F.col, names)).isNotNull(),
                     _turn(F.lit(role), F.concat_ws("\n\n", *map(F.col, names))))
              for role, names in layout.turns]
    return F.filter(F.array(*filled), lambda t: t.isNotNull())


def _turn(role: Column, text: Column) -> Column:
    role = F.coalesce(role.cast("string"), F.lit(""))
    for other, own in ROLES.items():
        role = F.when(role == other, own).otherwise(role)
    return F.struct(role.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def canonical(records: DataFrame, key: str) -> DataFrame:
    """``key`` and ``turns`` of each record, by the mapping that its fingerprint selects.

    A table that has all fields of a row layout has one row per turn, whatever else it holds.
    """
    there = set(field_paths(records.schema))
    by_row = [names for names in ROW_LAYOUTS if there >= set(names)]
    if by_row:
        # Each row is read by the first of them that it fills.
        said = F.coalesce(*[F.when(F.greatest(*[F.col(n).isNotNull() for n in names]), F.struct(
            *[F.col(n).alias(own) for n, own in zip(names, ROW_LAYOUTS[0])])) for names in by_row])
        return from_rows(records.select(key, said.alias("said")), key, *[f"said.{n}" for n in ROW_LAYOUTS[0]])
    usable = [x for x in LAYOUTS if there & set(x.paths) and
              (not x.each or there >= set(x.paths))]
    known = sorted({p for x in usable for p in x.paths} & there)
    if not known:
        return records.select(key, F.array().cast(TURNS).alias("turns"))
    # Beside a list that is preferred, other fields do not count.
    counts, listed = {SYSTEM: _filled(SYSTEM)} if SYSTEM in known else {}, F.lit(False)
    for layout in usable:
        counts = {p: _filled(p) & ~listed for p in layout.paths if p in there} | counts
        if layout.each:
            listed = reduce(or_, map(_filled, layout.paths), listed)
    own = F.sha2(F.concat_ws("\n", *[F.when(counts[p], p) for p in known]), 256)
    turns, seen = F.lit(None).cast(TURNS), set()
    for layout in usable:
        held = Layout(tuple((r, tuple(n for n in names if layout.each or n in there))
                            for r, names in layout.turns), layout.each)
        held = held if held.each else Layout(tuple(t for t in held.turns if t[1]))
        for more in [(), (SYSTEM,)] if held.each and SYSTEM in known else [()]:
            marks = {fingerprint([*some, *more]) for n in range(1, len(held.paths) + 1)
                     for some in combinations(held.paths, n)} - seen
            seen |= marks
            if marks:
                turns = F.when(own.isin(*marks), _turns(held, bool(more))).otherwise(turns)
    return records.select(key, F.coalesce(turns, F.array().cast(TURNS)).alias("turns"))


def from_rows(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """``key`` and ``turns`` of a table with one row per turn."""
    turns = F.array_sort(F.collect_list(F.struct(
        F.col(turn).alias("turn"), _turn(F.col(role), F.col(text)).alias("said"))))
    return rows.groupBy(key).agg(F.transform(turns, lambda t: t.said).alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_turns(chats: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``formatted`` and its mask: ``segments``, which joined give the
    formatted text, each with whether it counts for the loss."""
    def parts(turn: Column) -> Column:
        head = F.concat(F.lit("<|turn|>"), escape(turn.role), F.lit("<|text|>"))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn.text).alias("text"), (turn.role == "assistant").alias("loss")),
                       F.struct(F.lit("<|end|>").alias("text"), F.lit(False).alias("loss")))

    return (chats.withColumn("segments", F.flatten(F.transform("turns", parts))).drop("turns")
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), "")))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds."""
    ended = F.split(formatted, r"<\|end\|>")
    pieces = F.slice(ended, 1, F.size(ended) - 1)

    def turn(piece: Column) -> Column:
        both = F.split(piece, r"<\|text\|>")
        return F.struct(unescape(F.substring(both[0], 9, 1 << 30)).alias("role"),
                        unescape(both[1]).alias("text"))

    return F.transform(pieces, turn)


def read_loss(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss),
                                    lambda s: unescape(s.text)), "")


def formatted_chats(records: DataFrame) -> DataFrame:
    """Format conversations keyed by ``conv_id``, and sum up what can be read back."""
    chats = format_turns(canonical(records, "conv_id"))
    read = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                        read_loss(F.col("segments")).alias("loss"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
