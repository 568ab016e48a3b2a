"""Turn conversations into training text with a declarative template, and read it back.

A template says which role may follow which, how a turn is marked, and whose
words a model learns. Everything here is column expressions, so formatting
runs inside Spark's own operators.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BROKEN = "", "!"


class Template(NamedTuple):
    """``follows`` has pairs (role, next role); START comes before the first turn. A chat must end with a role in ``ends``."""

    opening: str
    closing: str
    follows: tuple[tuple[str, str], ...]
    ends: tuple[str, ...]
    learnt: tuple[str, ...]
    #: Strings that tokenizers or other templates read as commands; texts may not hold them as they are.
    controls: tuple[str, ...]


CHAT = Template(
    opening="<|im_start|>",
    closing="<|im_end|>\n",
    follows=((START, "system"), (START, "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")),
    ends=("assistant",),
    learnt=("assistant",),
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"),
)


def _pattern(template: Template, escaped: str) -> str:
    first = "".join(sorted({re.escape(c[0]) for c in template.controls}))
    rest = "|".join(re.escape(c[1:]) for c in template.controls)
    return rf"([{first}]){escaped}(\\*)(?={rest})"


def escape(text: Column, template: Template) -> Column:
    """Put one more backslash after the first character of every control string, so that none is left."""
    return F.regexp_replace(text, F.lit(_pattern(template, "")), F.lit(r"$1\\$2"))


def unescape(text: Column, template: Template) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, F.lit(_pattern(template, r"\\")), F.lit("$1$2"))


def format_chats(turns: DataFrame, template: Template = CHAT, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: id, ``segments``, ``formatted`` and ``valid``.

    ``segments`` are the pieces of the formatted text in order, each with a
    flag that says whether a model learns it. Turns come in order of ``turn``
    (null first), equal ones in order of role and text; repeated rows are
    repeated turns. Null roles and texts are empty. ``valid`` tells whether the
    roles follow each other as the template allows; other conversations are
    formatted all the same. Rows with a null id form one conversation.
    """
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(id).alias(id)).agg(F.array_sort(F.collect_list(row)).alias("_turns"))

    steps = F.array(*(F.lit(f"{a}\n{b}") for a, b in template.follows))
    state = F.aggregate(
        "_turns",
        F.lit(START),
        lambda s, t: F.when(F.array_contains(steps, F.concat(s, F.lit("\n"), t["role"])), t["role"]).otherwise(BROKEN),
    )

    def pieces(t: Column) -> Column:
        def piece(value: Column, learnt: Column) -> Column:
            return F.struct(value.alias("text"), learnt.alias("learnt"))

        head = F.concat(F.lit(template.opening), F.url_encode(t["role"]), F.lit("\n"))
        return F.array(
            piece(head, F.lit(False)),
            piece(escape(t["text"], template), t["role"].isin(*template.learnt)),
            piece(F.lit(template.closing), F.lit(False)),
        )

    out = chats.select(id, F.flatten(F.transform("_turns", pieces)).alias("segments"), state.isin(*template.ends).alias("valid"))
    return out.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    parts = F.split(formatted, re.escape(template.closing))

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.url_decode(F.substr(head, F.lit(len(template.opening) + 1)))
        return F.struct(role.alias("role"), unescape(F.substr(part, F.char_length(head) + 2), template).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learnt_text(segments: Column, template: Template = CHAT) -> Column:
    """All text that a model learns from a conversation, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learnt"]), lambda s: unescape(s["text"], template)), "")
