"""Chat records of any known layout as canonical turns, and turns as one marked-up training text.

A record's layout is recognised by a hash of those of its nested field paths that hold
turns, which selects a declarative mapping to turns; other fields don't matter. Turns are written as ``<turn ROLE>TEXT</turn>``; inside
roles and texts ``\\``, ``<`` and ``>`` are escaped, so no text can look like a mark and
every turn can be read back exactly. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.texts import column, unused, without

#: Layouts that hold a list of turns: the list, its role field and its text field. The first that fits applies.
TURN_LISTS = [("messages", "role", "content"), ("messages", "role", "text"), ("conversations", "from", "value")]
#: Layouts with one field per turn: role and the fields whose texts make up the turn. Used where no list of turns fits.
TURN_FIELDS = [
    [("user", ["prompt"]), ("assistant", ["completion"])],
    [("user", ["prompt"]), ("assistant", ["response"])],
    [("user", ["instruction", "input"]), ("assistant", ["output"])],
    [("user", ["instruction"]), ("assistant", ["output"])],
]
#: A field that holds a first turn of its own, in any layout.
SYSTEM = "system"
#: The roles' names in records that say who a turn is from; other layouts keep their own.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
#: Characters with a meaning in the template, and what stands for them inside a role or text.
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}


def has_path(record: Column, path: str) -> Column:
    """Whether a variant record has ``FIELD``, or an item with ``LIST.FIELD``, and no list or object as its value."""
    *items, field = path.split(".")
    get = lambda value: F.try_variant_get(value, f"$.{field}", "variant")
    values = F.transform(F.try_variant_get(record, f"$.{items[0]}", "array<variant>"), get) if items else F.array(get(record))
    kinds = F.transform(values, lambda v: F.when(v.isNotNull(), F.schema_of_variant(v)))
    nested = F.exists(kinds, lambda k: F.coalesce(k.startswith("ARRAY<") | k.startswith("OBJECT<"), F.lit(False)))
    return F.coalesce(F.exists(kinds, lambda k: k.isNotNull()) & ~nested, F.lit(False))


def has_layout(record: Column, paths: list[str]) -> Column:
    """Whether the hash of those of ``paths`` that a variant record has is the hash of them all."""
    found = F.concat_ws(",", *[F.when(has_path(record, p), F.lit(p)) for p in paths])
    return F.xxhash64(found) == F.xxhash64(F.lit(",".join(paths)))


def canonical_turns(record: Column) -> Column:
    """``array<struct<role, text>>`` of a variant record; null if its layout is not known.

    Missing roles and texts become empty.
    """
    named = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    layouts = []
    for items, role, text in TURN_LISTS:
        name = (lambda r: F.coalesce(named[r], r)) if role == "from" else (lambda r: r)
        found = F.try_variant_get(record, f"$.{items}", f"array<struct<`{role}`: string, `{text}`: string>>")
        layouts.append(([f"{items}.{role}", f"{items}.{text}"],
                        F.transform(found, lambda t: F.struct(name(t[role]).alias("role"), t[text].alias("text")))))
    turn = lambda role, fields: F.struct(F.lit(role).alias("role"), F.concat_ws("\n", *[
        F.nullif(F.variant_get(record, f"$.{f}", "string"), F.lit("")) for f in fields]).alias("text"))
    for turns in TURN_FIELDS:
        layouts.append(([f for _, fields in turns for f in fields], F.array(*[turn(*t) for t in turns])))
    turns = F.lit(None).cast("array<struct<role: string, text: string>>")
    for paths, mapped in reversed(layouts):
        turns = F.when(has_layout(record, paths), mapped).otherwise(turns)
    turns = F.when(has_path(record, SYSTEM), F.concat(F.array(turn("system", [SYSTEM])), turns)).otherwise(turns)
    return F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))


def escaped(text: Column) -> Column:
    for char, code in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for char, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def format_chats(df: DataFrame, record_col: str, keep: list[str], loss_role: str = "assistant") -> DataFrame:
    """The ``keep`` columns with ``formatted`` and ``loss_lengths`` of each variant record.

    ``loss_lengths`` has one number per turn: how many characters (code points) before
    the turn's end mark are under the loss mask, all of the text for ``loss_role`` and 0
    for others. Both are null where the record's layout is not known.
    """
    kept, turns = [column(c) for c in without(keep, ["formatted", "loss_lengths"])], unused("turns", keep)
    texts = df.select(*kept, F.transform(canonical_turns(column(record_col)), lambda t: F.struct(
        t["role"].alias("role"), escaped(t["text"]).alias("text"))).alias(turns))
    written = F.transform(turns, lambda t: F.concat(F.lit("<turn "), escaped(t["role"]), F.lit(">"), t["text"], F.lit("</turn>\n")))
    lengths = F.transform(turns, lambda t: F.when(t["role"] == loss_role, F.char_length(t["text"])).otherwise(0))
    return texts.select(*kept, F.array_join(written, "").alias("formatted"), lengths.alias("loss_lengths"))


def _written_turns(formatted: Column) -> Column:
    """``ROLE>TEXT`` of each turn, still escaped: a ``<`` only ever begins a mark."""
    return F.transform(F.filter(F.split(formatted, "<"), lambda p: F.startswith(p, F.lit("turn "))), lambda p: F.substr(p, F.lit(6)))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as ``array<struct<role, text>>``."""
    return F.transform(_written_turns(formatted), lambda p: F.struct(
        unescaped(F.substring_index(p, ">", 1)).alias("role"),
        unescaped(F.substr(p, F.locate(">", p) + 1)).alias("text")))


def read_loss_text(formatted: Column, loss_lengths: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.zip_with(_written_turns(formatted), loss_lengths, lambda p, n: F.when(
        n > 0, unescaped(F.right(p, n))).otherwise("")), "")


def conversation_records(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``id_col`` and ``record``: each conversation's rows, in turn order, as one variant record.

    Repeated rows are repeated turns; rows of one turn number are ordered by role and text.
    """
    turns = F.array_sort(F.collect_list(F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))))
    messages = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(id_col).agg(F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))
