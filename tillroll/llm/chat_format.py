"""Chat records of different layouts, as canonical turns and training text.

A record's schema fingerprint is a hash of those nested field paths that a layout knows.
It selects a declarative mapping from that layout to canonical turns. Turns are written with
control strings around them; the same strings inside texts are escaped, so the
turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How one record layout maps to turns.

    With ``role``, the turns are the elements at ``path`` (or the record itself), and ``role`` and
    ``text`` name their fields; ``roles`` renames roles to the canonical ones. Otherwise ``fields``
    gives each turn's role and the fields its text is joined from.
    """

    path: str = ""
    role: str = ""
    text: str = ""
    roles: tuple[tuple[str, str], ...] = ()
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()

    @property
    def paths(self) -> list[str]:
        """The nested field paths that the mapping needs; a record may have others."""
        if self.role:
            return [f"{self.path}[].{name}" if self.path else name for name in (self.role, self.text)]
        return [name for _, names in self.fields for name in names]


#: Layouts with more fields come before those that need only some of them.
LAYOUTS = {
    "messages": Layout("messages", "role", "content"),
    "turns": Layout("turns", "role", "text"),
    "from_value": Layout("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"))),
    "instruction_input": Layout(fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    "instruction": Layout(fields=(("user", ("instruction",)), ("assistant", ("output",)))),
    "system_prompt_response": Layout(fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    "prompt_completion": Layout(fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    "prompt_response": Layout(fields=(("user", ("prompt",)), ("assistant", ("response",)))),
    "message": Layout("", "role", "text"),
}
#: Longer JSON records may be refused by the parser.
LONGEST_RECORD = 16_000_000


def fingerprint(paths: Iterable[str]) -> str:
    """A hash of nested field paths."""
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()


def _renamed(role: Column, layout: Layout) -> Column:
    for name, canonical in layout.roles:
        role = F.when(role == name, canonical).otherwise(role)
    return F.coalesce(role, F.lit(""))


def _turns(layout: Layout, read: Callable[[str, str], Column]) -> Column:
    """The layout's turns; ``read`` gives a record's field as a type."""
    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    if layout.path:
        found = read(layout.path, f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")
        return F.transform(found, lambda t: turn(_renamed(t[layout.role], layout), t[layout.text]))
    if layout.role:
        return F.array(turn(_renamed(read(layout.role, "string"), layout), read(layout.text, "string")))
    return F.array(*[turn(F.lit(role), F.concat_ws("\n\n", *[F.nullif(read(name, "string"), F.lit("")) for name in names]))
                     for role, names in layout.fields])


def _typed_turns(records: DataFrame, layouts: dict[str, Layout]) -> tuple[Column, Column]:
    """Name of the layout and turns of records whose fields are columns; their schema has the paths."""
    columns = {}
    for field in records.schema.fields:
        inner = field.dataType.elementType if isinstance(field.dataType, ArrayType) else None
        columns |= {f"{field.name}[].{f.name}": None for f in inner.fields} if isinstance(inner, StructType) else {field.name: None}
    for name, layout in layouts.items():
        if fingerprint(p for p in layout.paths if p in columns) == fingerprint(layout.paths):
            def read(path: str, kind: str, layout=layout) -> Column:
                if not kind.startswith("array"):
                    return F.col(path).cast(kind)
                return F.transform(path, lambda t: F.struct(*[t[f].cast("string").alias(f) for f in (layout.role, layout.text)]))
            return F.lit(name), _turns(layout, read)
    raise ValueError(f"no layout has its fields among the columns {records.columns}")


def _parsed_turns(layouts: dict[str, Layout]) -> tuple[Column, Column]:
    """Name of the layout and turns of each JSON text in ``record``; null where no layout fits."""
    too_long = F.raise_error(F.lit("a chat record is too long to be parsed; pass its fields as columns"))
    value = F.try_parse_json("record")
    value = F.when(value.isNull() & (F.length("record") > LONGEST_RECORD), too_long.cast("variant")).otherwise(value)
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)

    for key, layout in reversed(layouts.items()):
        if layout.path:
            elements = F.try_variant_get(value, f"$.{layout.path}", "array<variant>")
            met = [_any_has(elements, field) for field in (layout.role, layout.text)]
        else:
            met = [F.try_variant_get(value, f"$.{field}", "variant").isNotNull() for field in layout.paths]
        paths = F.concat_ws("\n", *[F.when(there, path) for there, path in zip(met, layout.paths)])
        fits = F.sha2(paths, 256) == fingerprint(layout.paths)
        name = F.when(fits, key).otherwise(name)
        turns = F.when(fits, _turns(layout, lambda path, kind: F.try_variant_get(value, f"$.{path}", kind))).otherwise(turns)
    return name, turns


def _any_has(elements: Column, field: str) -> Column:
    return F.exists(elements, lambda e: F.try_variant_get(e, f"$.{field}", "variant").isNotNull())


def canonical_turns(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """``conv_id, turn, layout, turns`` for each of ``records``; the last two are null for unknown layouts.

    A record is JSON text in the column ``record``, or else its fields are columns, whose texts
    may have any length. The first layout whose field paths all occur is taken; other fields are
    ignored. Null roles and texts become empty. JSON the parser refuses for its length is an error.
    """
    name, turns = _parsed_turns(layouts) if "record" in records.columns else _typed_turns(records, layouts)
    return records.select("conv_id", "turn", name.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    """Put a backslash inside every ``<|``, one more where backslashes are there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_in(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chats(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """One row for each ``conv_id`` of ``records`` (as ``canonical_turns`` reads them): its training text.

    A conversation may be one record or many, which ``turn`` puts in order; ties
    are ordered by their content, and a null ``turn`` comes first. ``segments`` has the
    text in pieces with ``loss``, true for what the assistant says; ``formatted`` is all of
    them joined. ``unmapped`` counts records of unknown layout, which give no turns.
    A conversation's text is one value, so it must fit in a task's memory.
    """
    turns = canonical_turns(records, layouts)
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "turns"))).alias("rows"),
                                         F.count_if(F.col("layout").isNull()).alias("unmapped"))
    every = F.flatten(F.transform("rows", lambda r: F.coalesce(r["turns"], F.array().cast(TURNS))))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform(every, lambda t: F.array(
        piece(F.concat(F.lit(START), _role_in(t["role"]), F.lit("\n")), F.lit(False)),
        piece(escape(t["text"]), t["role"] == "assistant"), piece(F.lit(END), F.lit(False)))))
    return (chats.select("conv_id", segments.alias("segments"), "unmapped")
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda _, i: i > 0)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        size = F.length(piece) - F.length(role) - len(END) - 1
        return F.struct(_role_out(role).alias("role"), unescape(F.substring(piece, F.length(role) + 2, size)).alias("text"))

    return F.transform(pieces, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
