"""Chat conversations as training text: turn marks, escaped texts and the parts that bear loss.

A template declares the marks, which role may follow which, and whose texts the model learns. A
finite-state machine over the roles checks the order of turns. Marks that stand inside a text are
escaped, so that the formatted text can always be read back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "", "<end>"


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written.

    A turn is ``turn`` role ``text`` text ``end``. ``follows`` lists for each state, which is the
    role of the turn before (``START`` at first), the roles that may come next; ``END`` among them
    lets a conversation end there. Texts of the roles in ``learned`` bear loss, marks never do.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", END)})

    def __post_init__(self):
        marks = (self.turn, self.text, self.end)
        first = {m[:1] for m in marks}
        if len(set(marks)) < 3 or any(len(m) < 2 or "\\" in m or first & set(m[1:]) for m in marks):
            raise ValueError("marks must differ, have two characters or more and no backslash, and begin "
                             "with a character that stands nowhere else in them")

    def _between(self, there: str) -> str:
        """A pattern for what stands ``there``, between the first character of a mark and its rest."""
        return "|".join(there.format(first=re.escape(m[0]), rest=re.escape(m[1:])) for m in (self.turn, self.text, self.end))

    def escape(self, text: Column) -> Column:
        """``text`` with one more backslash behind the first character of each mark in it."""
        return F.regexp_replace(text, self._between(r"(?<={first})(?=\\*{rest})"), r"\\")

    def unescape(self, text: Column) -> Column:
        """The text that ``escape`` was given."""
        return F.regexp_replace(text, self._between(r"(?<={first})\\(?=\\*{rest})"), "")


def _order_error(turns: Column, template: ChatTemplate) -> Column:
    """Run the state machine over the turns' roles: the number of the first turn that may not stand
    where it does, the number of turns if the conversation may not end there, null if all is right."""
    moves = F.create_map(*[F.lit(x) for state, roles in template.follows.items() for role in roles
                           for x in (f"{state}\n{role}", True)])
    allowed = lambda state, role: F.coalesce(F.try_element_at(moves, F.concat(state, F.lit("\n"), role)), F.lit(False))
    begin = F.struct(F.lit(START).alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("error"))
    step = lambda s, t: F.struct(
        t["role"].alias("state"), (s["at"] + 1).alias("at"),
        F.when(s["error"].isNull() & ~allowed(s["state"], t["role"]), s["at"]).otherwise(s["error"]).alias("error"))
    stop = lambda s: F.when(s["error"].isNull() & ~allowed(s["state"], F.lit(END)), s["at"]).otherwise(s["error"])
    return F.aggregate(turns, begin, step, stop)


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): conv_id, ``segments`` and
    ``order_error``.

    ``segments`` is an array of (text, loss); joined, its texts are the formatted conversation.
    ``order_error`` is null if the template allows the order of the roles, else the number, from 0,
    of the first turn that it does not allow (the number of turns if it ended too early). Such
    conversations are formatted all the same, and the caller decides about them.

    Turns stand in the order of ``turn``, null first, ties by role and then text; repeated rows are
    turns of their own. A null role or text counts as empty, rows with a null conv_id as one
    conversation. Other columns are left out. An empty table gives none. A conversation becomes
    one value, so each must fit in a task's memory; no two need to fit together.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn), template.escape(t["role"]), F.lit(template.text)), F.lit(False)),
        segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.end), F.lit(False)))))
    return talks.select("conv_id", segments.alias("segments"), _order_error(F.col("turns"), template).alias("order_error"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text that bears loss, in order, as it was before formatting."""
    texts = F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return F.array_join(texts, "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    parts = F.split(formatted, re.escape(template.turn))
    def turn(part: Column) -> Column:
        body = F.substring_index(part, template.end, 1)
        role = F.substring_index(body, template.text, 1)
        text = F.substr(body, F.length(role) + len(template.text) + 1)
        return F.struct(template.unescape(role).alias("role"), template.unescape(text).alias("text"))
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def formatted_digests(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations and read them back from the result.

    Returns conv_id, n_turns, turns_sha256 (of role and text of each turn, each with a line feed
    behind it), loss_chars and loss_sha256 (code points and digest of the text that bears loss),
    formatted_chars and order_error. Odd rows count as in ``format_conversations``.
    """
    done = format_conversations(rows, template).withColumn("formatted", formatted_text(F.col("segments")))
    read = done.select("*", read_turns(F.col("formatted"), template).alias("turns"),
                       learned_text(F.col("segments"), template).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "order_error")
