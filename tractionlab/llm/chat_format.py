"""Chat records of many layouts as one marked-up text with a loss mask.

The nested field paths of a table are hashed, and the hash is looked up for the
mapping that turns its records into canonical turns, an array of (``role``,
``text``). Where a table mixes layouts, each record is looked up by the hash of the
fields that it fills. Formatting marks each turn, and escapes anything in a text
that looks like a mark, so that the turns can be read back exactly.

Defined results: null roles and texts count as empty, and a record without turns
gives an empty text. Turns with equal places are ordered by role and text;
repeated turns are all kept. Input columns that have an output's name are replaced.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractionlab.llm.text_statistics import bound

START, END = "<|im_start|>", "<|im_end|>\n"

#: Field paths of each known layout, and the SQL expression of its turns.
LAYOUTS = (
    ("messages[].role messages[].content", "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    ("turns[].role turns[].text", "transform(turns, t -> named_struct('role', t.role, 'text', t.text))"),
    (
        "conversations[].from conversations[].value",
        "transform(conversations, m -> named_struct('role', CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))",
    ),
    (
        "instruction input output",
        "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', instruction, nullif(input, ''))), named_struct('role', 'assistant', 'text', output))",
    ),
    ("instruction output", "array(named_struct('role', 'user', 'text', instruction), named_struct('role', 'assistant', 'text', output))"),
    ("instruction response", "array(named_struct('role', 'user', 'text', instruction), named_struct('role', 'assistant', 'text', response))"),
    ("prompt completion", "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', completion))"),
    ("prompt response", "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', response))"),
    ("question answer", "array(named_struct('role', 'user', 'text', question), named_struct('role', 'assistant', 'text', answer))"),
)


def field_paths(kind: T.DataType, path: str = "") -> set[str]:
    """The paths of all plain fields below a type, in lower case; ``[]`` stands for an array's elements."""
    if isinstance(kind, T.StructType):
        return set().union(*(field_paths(f.dataType, f"{path}.{f.name.lower()}" if path else f.name.lower()) for f in kind))
    return field_paths(kind.elementType, f"{path}[]") if isinstance(kind, T.ArrayType) else {path}


def fingerprint(paths: set[str]) -> str:
    """The hash of a set of field paths."""
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


#: Mappings by the fingerprint of the paths that they read.
MAPPINGS = {fingerprint(set(paths.split())): (set(paths.split()), turns) for paths, turns in LAYOUTS}

#: All paths that some layout reads; others, such as ids, take no part in a fingerprint.
CHAT_PATHS = set().union(*(paths for paths, _ in MAPPINGS.values()))


def is_filled(path: str) -> Column:
    """Whether a record has a value at a path, or elements in the array that holds it."""
    name, is_array, _ = path.partition("[]")
    return F.size(name) > 0 if is_array else F.col(name).isNotNull()


def canonical_turns(df: DataFrame) -> Column:
    """The turns of each record, by the mapping that the fingerprint of its fields selects.

    A record whose filled fields are no known layout takes the first layout that
    it fills whole, else the first that it fills in part; its other fields are
    ignored.
    """
    paths = field_paths(df.schema) & CHAT_PATHS
    if known := MAPPINGS.get(fingerprint(paths)):
        return F.expr(known[1])
    usable = {mark: (read, F.expr(turns)) for mark, (read, turns) in MAPPINGS.items() if read <= paths}
    if not usable:
        raise ValueError(f"no known chat layout among the fields {sorted(field_paths(df.schema))}")
    filled = F.array_compact(F.array(*(F.when(is_filled(path), F.lit(path)) for path in sorted(paths))))
    fits = lambda how: [F.when(reduce(how, map(is_filled, sorted(read))), turns) for read, turns in usable.values()]
    other = F.coalesce(*fits(and_), *fits(or_), *(turns for _, turns in usable.values()))

    def selected(mark: Column) -> Column:
        cases = reduce(lambda found, item: found.when(mark == item[0], item[1][1]), usable.items(), F)
        return cases.otherwise(other)

    return bound(F.sha2(F.array_join(filled, "\n"), 256), selected)


def gather_turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One record per conversation, with its ``turns`` in order, from a table of one row per turn."""
    one = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return rows.groupBy(conversation).agg(F.sort_array(F.collect_list(one)).alias("turns"))


def escape(text: Column) -> Column:
    """``text`` with a backslash more in each ``<|`` and each ``<`` and ``|`` with only backslashes between."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_chats(df: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``df`` with ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the places of the texts of ``trained_role``, as
    (``start``, ``length``) in bytes of the UTF-8 text, ``start`` from 0.
    """
    clean = lambda turn: F.struct(F.coalesce(turn["role"], F.lit("")).alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text"))
    parts = lambda turn: F.struct(
        F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n")).alias("head"),
        escape(turn["text"]).alias("body"),
        (turn["role"] == trained_role).alias("trained"),
    )
    turns = F.coalesce(canonical_turns(df), F.array().cast("array<struct<role:string,text:string>>"))
    found = F.transform(F.transform(turns, clean), parts)

    def spans(parts: Column) -> Column:
        size = lambda p: F.octet_length(p["head"]) + F.octet_length(p["body"]) + len(END)
        none = F.array().cast("array<struct<start:int,length:int>>")
        span = lambda at, p: F.struct((at + F.octet_length(p["head"])).alias("start"), F.octet_length(p["body"]).alias("length"))
        step = lambda done, p: F.struct(
            (done["at"] + size(p)).alias("at"),
            F.when(p["trained"], F.array_append(done["spans"], span(done["at"], p))).otherwise(done["spans"]).alias("spans"),
        )
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])

    text = lambda parts: F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    both = bound(found, lambda parts: F.struct(text(parts).alias("formatted"), spans(parts).alias("loss_spans")))
    return df.withColumn("formatted", both).withColumns({"loss_spans": F.col("formatted.loss_spans"), "formatted": F.col("formatted.formatted")})


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as it was given them."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(head) + 2, F.length(part) - F.length(head) - 1 - len(END))
        return F.struct(F.url_decode(head).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    cut = lambda data, span: unescape(F.substring(data, span["start"] + 1, span["length"]).cast("string"))
    return bound(formatted.cast("binary"), lambda data: F.transform(loss_spans, lambda span: cut(data, span)))
