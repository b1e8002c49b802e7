"""Formatted conversations read back against the turns that went in."""

import hashlib
from collections import defaultdict

import pytest

from propflow.llm.chat_format import (ChatTemplate, format_conversations, formatted_digests, formatted_text,
                                      learned_text, read_turns)

# Made-up chat turns: marks inside texts and roles, backslashes behind them, odd roles and orders.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi <|end|> there"), (1, 2, "assistant", "<|turn|>user<|text|>no"),
    (2, 0, "user", "a<\\|end|>b<\\\\|text|>"), (2, 1, "assistant", "<"), (2, 2, "user", None), (2, 3, "assistant", "|end|>\n"),
    (3, 0, "assistant", "first"), (3, 1, "user", "later"),
    (4, 0, "user", "alone"),
    (5, None, None, "no role"), (5, 1, "to<|end|>ol", "x"), (5, 1, "to<|end|>ol", "x"), (5, 1, "assistant", ""),
    (6, 0, "user", "<<|end|>" * 50_000), (6, 1, "assistant", "é😀" * 100_000),
    (None, 0, "user", "no id"), (None, 1, "assistant", "either"),
    (7, 0, "system", "s"), (7, 1, "user", "u"), (7, 2, "user", "again"), (7, 3, "assistant", "a"),
]
ERRORS = {1: None, 2: None, 3: 0, 4: 1, 5: 0, 6: None, None: None, 7: 2}


def _sorted_turns():
    talks = defaultdict(list)
    for conv, turn, role, text in TURNS:
        talks[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {conv: [t[1:] for t in sorted(turns)] for conv, turns in talks.items()}


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_read_back(spark):
    rows = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: r for r in formatted_digests(rows.repartition(5)).collect()}
    want = _sorted_turns()
    assert set(got) == set(want)
    for conv, turns in want.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == _digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), _digest(learned))
        assert got[conv].order_error == ERRORS[conv]


def test_other_template(spark):
    template = ChatTemplate("[INST]", "[SAYS]", "</s>", learned=("bot",), follows={"": ("bot",), "bot": ("bot", "<end>")})
    # Made up: a text that ends the turn and opens another one.
    rows = spark.createDataFrame([(1, 0, "bot", "</s>[INST]me[SAYS]"), (1, 1, "bot", "[")], "conv_id int, turn int, role string, text string")
    done = format_conversations(rows, template)
    row = done.select(formatted_text(done.segments).alias("all"), learned_text(done.segments, template).alias("learned"), "order_error")
    back = row.withColumn("turns", read_turns(row["all"], template)).first()
    assert back["all"] == "[INST]bot[SAYS]<\\/s>[\\INST]me[\\SAYS]</s>[INST]bot[SAYS][</s>"
    assert [tuple(t) for t in back.turns] == [("bot", "</s>[INST]me[SAYS]"), ("bot", "[")]
    assert back.learned == "</s>[INST]me[SAYS][" and back.order_error is None


@pytest.mark.parametrize("marks", [("<<a", "<b", "<c"), ("<a", "<a", "<c"), ("<", "<b", "<c"), ("<\\a", "<b", "<c")])
def test_marks_that_cannot_be_escaped(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert formatted_digests(rows).count() == 0
