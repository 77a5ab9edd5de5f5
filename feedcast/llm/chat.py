"""Chat data of many layouts as one text format with a loss mask.

A row's layout is known by its fingerprint: the hash of the nested field paths that hold
values. Each layout maps its fields to turns by a declaration, not by code. Texts are
put between control strings; a control string inside a text is escaped, so that the turns
can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"


@dataclass(frozen=True)
class Layout:
    """How a kind of row becomes turns.

    Either ``messages`` names an array with a role and a text field, or ``fields`` gives (role,
    field) in order. A row has the layout if it has all ``required`` paths and no others but ``optional`` ones.
    """

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    messages: tuple[str, str, str] | None = None
    fields: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def fingerprints(self) -> list[Column]:
        sets = (extra for n in range(len(self.optional) + 1) for extra in combinations(self.optional, n))
        return [_hash_of(F.lit(",".join(sorted((*self.required, *extra))))) for extra in sets]

    def turns(self, columns: list[str]) -> Column:
        """Array of turns from a row of this layout; null texts are empty."""
        if self.messages:
            messages, role, text = self.messages
            return F.transform(messages, lambda m: _turn(self._named(F.coalesce(m[role].cast("string"), F.lit(""))), m[text]))
        turns = [F.when(F.col(field).isNotNull(), _turn(F.lit(role), F.col(field))) for role, field in self.fields if field in columns]
        return F.filter(F.array(*turns), lambda turn: turn.isNotNull())

    def _named(self, role: Column) -> Column:
        for old, new in self.roles:
            role = F.when(role == old, new).otherwise(role)
        return role


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


LAYOUTS = (
    Layout("messages", ("messages",), ("messages[].role", "messages[].content"), messages=("messages", "role", "content")),
    Layout("conversations", ("conversations",), ("conversations[].from", "conversations[].value"),
           messages=("conversations", "from", "value"), roles=(("human", "user"), ("gpt", ASSISTANT))),
    Layout("instruction", ("instruction", "output"), ("system", "input"),
           fields=(("system", "system"), ("user", "instruction"), ("user", "input"), (ASSISTANT, "output"))),
    Layout("prompt and completion", ("prompt", "completion"), ("system",),
           fields=(("system", "system"), ("user", "prompt"), (ASSISTANT, "completion"))),
    Layout("prompt and response", ("prompt", "response"), ("system",),
           fields=(("system", "system"), ("user", "prompt"), (ASSISTANT, "response"))),
    Layout("question and answer", ("question", "answer"), (), fields=(("user", "question"), (ASSISTANT, "answer"))),
)


def _below(step: Callable[[Column], Column], test: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda value: test(step(value))


def _any(test: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda value: F.coalesce(F.exists(value, lambda item: test(item)), F.lit(False))


def _field(name: str) -> Callable[[Column], Column]:
    return lambda value: value[name]


def _paths(kind: T.DataType, path: str) -> Iterator[tuple[str, Callable[[Column], Column]]]:
    """Nested field paths of a value, its own first, each with a test of whether a value has it."""
    yield path, lambda value: value.isNotNull()
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            for inner, test in _paths(field.dataType, f"{path}.{field.name}"):
                yield inner, _below(_field(field.name), test)
    elif isinstance(kind, T.ArrayType):
        names = kind.elementType.fields if isinstance(kind.elementType, T.StructType) else []
        for field in names:
            for inner, test in _paths(field.dataType, f"{path}[].{field.name}"):
                yield inner, _any(_below(_field(field.name), test))


def _hash_of(paths: Column) -> Column:
    return F.xxhash64(paths)


def fingerprint(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the field paths with values in a row, of those that any layout speaks of."""
    known = {path for layout in layouts for path in (*layout.required, *layout.optional)}
    present = []
    for field in records.schema.fields:
        present += [(path, F.when(test(F.col(f"`{field.name}`")), F.lit(path)))
                    for path, test in _paths(field.dataType, field.name) if path in known]
    return _hash_of(F.concat_ws(",", *[column for _, column in sorted(present, key=lambda p: p[0])]))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout``, the name of each row's layout, and ``turns``, an array of role and text.

    A row whose fingerprint no layout has keeps nulls in both; no row is dropped.
    """
    found, print_ = records.withColumn("layout_print", fingerprint(records, layouts)), F.col("layout_print")
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        if all(path.split("[")[0] in records.columns for path in layout.required):
            own = print_.isin(*layout.fingerprints())
            name = F.when(own, layout.name).otherwise(name)
            turns = F.when(own, layout.turns(records.columns)).otherwise(turns)
    return found.withColumns({"layout": name, "turns": turns}).drop("layout_print")


def _escaped(text: Column) -> Column:
    """Put one more backslash into each ``<|``, ``<\\|``, ...: no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_escaped(role: Column) -> Column:
    return _escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_unescaped(role: Column) -> Column:
    return F.replace(F.replace(_unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chat(rows: DataFrame, turns: str = "turns") -> DataFrame:
    """Add ``segments``, the formatted text in pieces with ``loss`` true for what assistants say, and ``formatted``, all of it."""
    pieces = F.flatten(F.transform(turns, lambda turn: F.array(
        F.struct(F.concat(F.lit(TURN_START), _role_escaped(turn["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(_escaped(turn["text"]).alias("text"), (turn["role"] == ASSISTANT).alias("loss")),
        F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")))))
    return rows.withColumn("segments", pieces).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted text, as they were."""
    parts = F.split(formatted, TURN_END.replace("|", r"\|"))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        _role_unescaped(F.substring_index(F.substr(part, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
        _unescaped(F.substr(part, F.locate("\n", part) + 1)).alias("text")))


def read_loss_text(segments: str) -> Column:
    """All text under the loss mask, joined."""
    learnt = F.filter(segments, lambda piece: piece["loss"])
    return F.array_join(F.transform(learnt, lambda piece: _unescaped(piece["text"])), "")


def conversation_records(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Gather a table of one row per turn into records with ``messages``, in order of turn, role and text."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("content"))))
    return rows.groupBy(F.col(conv_id).alias("conv_id")).agg(ordered.alias("messages"))
