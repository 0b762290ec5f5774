"""Conversations as training text whose control strings cannot be forged by what the speakers say.

    <s>[INST] user [/INST]Hello</s>Anyone there?</s><s>[INST] assistant [/INST]Yes.</s>

Each speaker is introduced once; every one of their turns ends with `</s>`. A control string within a text gets a backslash
after its first character, and one more if it has some already, so that texts read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SAYS, END = "<s>[INST] ", " [/INST]", "</s>"
INSIDE = r"/?(?:s>|INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{INSIDE})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{INSIDE})", "$1$2")


def format_conversations(
    df: DataFrame, learned_role: str = "assistant", id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for each conversation: the id column and `segments`, an array of (`text`, `loss`).

    The segments' joined texts are the formatted conversation (see `formatted`). `loss` marks those that a model should learn to
    say: the texts of `learned_role`, without any marks. Neighbouring turns of one role share an introduction.

    Turns are ordered by `turn_col`, nulls first, then by role and text; repeated rows each count. Null roles and texts count as
    empty, and a null id is a conversation of its own. Other columns play no part. A conversation has to fit into one row.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role_col, text_col))
    turns = df.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")))).alias("turns"))

    places = F.sequence(F.lit(0), F.size("turns") - 1)
    turn = F.col("turns")
    first = F.filter(places, lambda i: (i == 0) | (F.get(turn, i).role != F.get(turn, i - 1).role))
    ends = F.concat(F.slice("first", F.lit(2), F.size("first")), F.array(F.size("turns")))
    runs = F.zip_with("first", ends, lambda start, end: F.slice(turn, start + 1, end - start))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def spoken(run: Column) -> Column:
        role = F.get(run, F.lit(0)).role
        opening = segment(F.concat(F.lit(OPEN), escaped(role), F.lit(SAYS)), F.lit(False))
        texts = F.transform(run, lambda t: F.array(segment(escaped(t.text), role == learned_role), segment(F.lit(END), F.lit(False))))
        return F.concat(F.array(opening), F.flatten(texts))

    return turns.withColumn("first", first).withColumn("runs", runs).select(id_col, F.flatten(F.transform("runs", spoken)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def learned(segments: Column) -> Column:
    """All texts that a model should learn to say, as they were before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation as they were given: an array of (`role`, `text`)."""

    def turns(run: Column) -> Column:
        role = F.substring_index(run, SAYS, 1)
        texts = F.split(F.substr(run, F.char_length(role) + len(SAYS) + 1), END)
        return F.transform(F.slice(texts, F.lit(1), F.size(texts) - 1), lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    runs = F.split(conversation, r"<s>\[INST\] ")
    return F.flatten(F.transform(F.slice(runs, F.lit(2), F.size(runs)), turns))
