"""Formatted conversations read back as they were given. All turns here are made up for the tests."""

import random

from pyspark.sql import functions as F

from transitcounts.llm.chat_format import format_conversations, formatted, learned, read_turns

SCHEMA = "conv_id long, turn int, role string, text string, segments string"


def read(df):
    out = format_conversations(df).withColumn("whole", formatted(F.col("segments")))
    return {r.conv_id: r for r in out.select("conv_id", "whole", read_turns(F.col("whole")).alias("turns"), learned(F.col("segments")).alias("learned")).collect()}


def test_layout(spark):
    rows = [(1, 2, "assistant", "Yes.", "x"), (1, 0, "user", "Hello", "x"), (1, 1, "user", "say </s>", "x")]
    found = read(spark.createDataFrame(rows, SCHEMA))[1]
    assert found.whole == "<s>[INST] user [/INST]Hello</s>say <\\/s></s><s>[INST] assistant [/INST]Yes.</s>"
    assert found.learned == "Yes."


def test_any_text_reads_back(spark):
    choose = random.Random(3)
    parts = ["<s>", "</s>", "[INST]", " [/INST]", "<", "[", "/", "s>", "INST]", "\\", "\n", " ", "é𝄞", "$1", ""]
    rows = []
    for conversation in range(200):
        for turn in range(choose.randint(1, 9)):
            text = "".join(choose.choices(parts, k=choose.randint(0, 12)))
            role = choose.choice(["user", "assistant", "assistant", "system", "a [/INST]\n</s>", ""])
            rows.append((conversation, turn, role, text, None))
    found = read(spark.createDataFrame(choose.sample(rows, len(rows)), SCHEMA))
    for conversation in range(200):
        turns = [(role, text) for c, _, role, text, _ in rows if c == conversation]
        assert [tuple(t) for t in found[conversation].turns] == turns
        assert found[conversation].learned == "".join(text for role, text in turns if role == "assistant")


def test_odd_rows(spark):
    rows = [(None, 0, "user", "a", None), (1, None, None, None, None), (1, 0, "assistant", "b", None), (1, 0, "assistant", "b", None), (2, 0, "assistant", "x" * 3_000_000, None)]
    found = read(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(t) for t in found[None].turns] == [("user", "a")]
    assert [tuple(t) for t in found[1].turns] == [("", ""), ("assistant", "b"), ("assistant", "b")]
    assert found[1].learned == "bb" and len(found[2].learned) == 3_000_000
    assert read(spark.createDataFrame([], SCHEMA)) == {}
