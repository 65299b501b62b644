"""Chat records of many layouts as canonical turns, rendered text and a loss mask.

A record's *schema fingerprint* is a hash of the nested field paths that it fills.  Each
``Mapping`` declares such paths and how they become turns, so the fingerprint alone selects
the conversion.  Columns that no mapping names (ids, metadata) do not take part.

``render`` writes turns as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``, and
lists the spans that training should learn from.  Control strings inside a role or text are
escaped, so ``parse`` gives back exactly what went in.

Defined results: null roles and texts count as empty; a record of an unknown layout has null
turns; a record without turns renders as an empty string.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"
TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Mapping:
    """One record layout.

    ``turns`` lists (role, field) for flat layouts.  ``messages`` names (list, role field, text
    field) for layouts that hold a list of messages.  ``optional`` fields may be unfilled.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()

    def paths(self) -> tuple[str, ...]:
        if self.messages:
            items, role, text = self.messages
            return items, f"{items}[].{role}", f"{items}[].{text}"
        return tuple(dict.fromkeys(field for _, field in self.turns))

    def layouts(self) -> list[tuple[str, ...]]:
        """The sets of filled paths that this mapping converts."""
        free = self.paths()[1:] if self.messages else self.optional
        return [tuple(sorted(set(self.paths()) - set(gone)))
                for n in range(len(free) + 1) for gone in combinations(free, n)]


MAPPINGS = (
    Mapping("messages", messages=("messages", "role", "content")),
    Mapping("message_texts", messages=("messages", "role", "text")),
    Mapping("conversations", messages=("conversations", "from", "value")),
    Mapping("instruction", (("system", "system"), ("user", "instruction"), ("user", "input"),
                            ("assistant", "output")), optional=("system", "input")),
    Mapping("prompt", (("system", "system"), ("user", "prompt"), ("assistant", "response")),
            optional=("system",)),
    Mapping("prompt_completion", (("user", "prompt"), ("assistant", "completion"))),
    Mapping("question", (("user", "question"), ("assistant", "answer"))),
)

#: Names that layouts use for the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def has_path(schema: DataType, path: str) -> bool:
    for name in path.split("."):
        items = name.endswith("[]")
        name = name.removesuffix("[]")
        if not isinstance(schema, StructType) or name not in schema.names:
            return False
        schema = schema[name].dataType
        if items:
            if not isinstance(schema, ArrayType):
                return False
            schema = schema.elementType
    return True


def filled(path: str) -> Column:
    """Whether a record fills a field; in a list, whether any item does."""
    items, nested, field = path.partition("[].")
    column = F.col(f"`{items}`")
    if not nested:
        return column.isNotNull()
    return F.coalesce(F.exists(column, lambda m: m[field].isNotNull()), F.lit(False))


def fingerprint(records: DataFrame, mappings: tuple[Mapping, ...] = MAPPINGS) -> Column:
    """A hash of the sorted field paths, of those any mapping names, that a record fills."""
    paths = sorted({p for m in mappings for p in m.paths() if has_path(records.schema, p)})
    if not paths:
        return F.xxhash64(F.lit(""))
    return F.xxhash64(F.concat_ws(",", *[F.when(filled(p), F.lit(p)) for p in paths]))


def turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"),
                    F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def convert(records: DataFrame, mapping: Mapping) -> Column:
    """The turns of a record that has the mapping's layout."""
    if mapping.messages:
        items, role, text = mapping.messages
        names = F.create_map([F.lit(x) for pair in ROLES.items() for x in pair])
        has = {f: has_path(records.schema, f"{items}[].{f}") for f in (role, text)}

        def message(m: Column) -> Column:
            named = m[role] if has[role] else F.lit(None)
            said = m[text] if has[text] else F.lit(None)
            return turn(F.coalesce(names[named.cast("string")], named), said)
        return F.transform(F.col(f"`{items}`"), message)
    said = [(role, F.col(f"`{f}`")) for role, f in mapping.turns if f in records.columns]
    return F.transform(F.filter(F.array(*[F.struct(F.lit(r).alias("role"), c.cast("string")
                                                   .alias("text")) for r, c in said]),
                                lambda t: t["text"].isNotNull()),
                       lambda t: turn(t["role"], t["text"]))


def canonical_turns(records: DataFrame, mappings: tuple[Mapping, ...] = MAPPINGS) -> Column:
    """The turns (role, text) of each record, by the mapping its fingerprint selects."""
    found = fingerprint(records, mappings)
    turns = F.lit(None).cast(TURNS)
    for mapping in reversed(mappings):
        needed = mapping.paths()[:1] if mapping.messages else set(mapping.paths()) - set(
            mapping.optional)
        if not all(has_path(records.schema, p) for p in needed):
            continue
        known = [F.xxhash64(F.lit(",".join(paths))) for paths in mapping.layouts()]
        turns = F.when(found.isin(known), convert(records, mapping).cast(TURNS)).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    """The text without any ``<|``: each gets a backslash, and each ``<\\|`` one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def header(role: Column) -> Column:
    """The opening of a turn; after escaping, ``<|n|>`` can only stand for a line break."""
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("<|n|>")),
                    F.lit("\n"))


def render(turns: Column) -> Column:
    """A struct of ``formatted`` text and ``loss_spans``, code points from start to end.

    The spans cover the text of each assistant turn.
    """
    pieces = F.transform(turns, lambda t: F.struct(
        header(t["role"]).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == ASSISTANT).alias("learn")))

    def spans(parts: Column) -> Column:
        def size(p: Column) -> Column:
            return F.char_length(p["head"]) + F.char_length(p["body"]) + len(END)

        def span(p: Column, i: Column) -> Column:
            before = F.aggregate(F.slice(parts, 1, i), F.lit(0), lambda n, q: n + size(q))
            start = before + F.char_length(p["head"])
            return F.struct(start.alias("start"), (start + F.char_length(p["body"])).alias("end"),
                            p["learn"].alias("learn"))
        learned = F.filter(F.transform(parts, span), lambda s: s["learn"])
        return F.transform(learned, lambda s: F.struct(s["start"], s["end"]))

    def rendered(parts: Column) -> Column:
        whole = F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(END)))
        return F.struct(F.array_join(whole, "").alias("formatted"),
                        spans(parts).alias("loss_spans"))

    return F.transform(F.array(pieces), rendered)[0]


def parse(formatted: Column) -> Column:
    """The turns of a rendered text."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b: b != "")

    def read(block: Column) -> Column:
        end = F.instr(block, "\n")
        role = F.replace(F.substring(block, F.lit(1), end - 1), F.lit("<|n|>"), F.lit("\n"))
        text = F.substring(block, end + 1, F.char_length(block) - end - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(blocks, read)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
