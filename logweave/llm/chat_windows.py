"""Conversations formatted into training windows of a limited number of tokens.

Prefix sums of the turns' tokens choose spans of whole turns.  Every window
repeats the system turn and a little history in front of its own turns; only
the assistant's texts among its own turns are targets, so each is learnt once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: what chat templates, this one's included, use to mark turns; a backslash after the first character makes it text
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
TARGET_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text without any control string, so that it can stand inside a template."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2$3")


def count_tokens(text: Column) -> Column:
    """Words and single signs, a stand-in for the tokens of a particular tokenizer."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def format_conversations(turns: DataFrame, max_tokens: int = 512, history_turns: int = 2,
                         history_tokens: int = 128) -> DataFrame:
    """Windows of the conversations in ``turns`` (conv_id, turn, role, text; one row per turn).

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``repeated`` (how many
    turns at its start belong to earlier windows) and ``targets``, the ranges of
    characters to learn from (``start``, ``end``, end exclusive).  Turns are
    never cut: a window exceeds ``max_tokens`` only by a turn that is too long
    in itself.  The history is at most ``history_turns`` turns and
    ``history_tokens`` tokens long.  Rows of a conversation are ordered by turn,
    then role and text; repeated rows are turns of their own.  Null roles and
    texts are empty, null ``conv_id`` is a conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.select("conv_id", "turn", "role", "text", count_tokens("text").cast("long").alias("tokens"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = rows.select(
        "conv_id", F.sum("tokens").over(order).alias("total"), F.count("*").over(order).alias("place"), "tokens",
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"), escape(F.col("text")).alias("body"),
        (F.col("role") == TARGET_ROLE).alias("target"), (F.col("role") == "system").alias("system"))
    whole = summed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "place", "total", "tokens", "head", "body", "target", "system"))).alias("turns"))
    first = F.element_at("turns", 1)
    kept = F.when(first["system"], 1).otherwise(0)
    room = F.lit(max_tokens - history_tokens) - F.when(first["system"], first["tokens"]).otherwise(0)
    planned = whole.select("conv_id", "turns", kept.alias("kept"), room.alias("room"))
    planned = planned.select("conv_id", "turns", "kept", F.posexplode(_spans()).alias("window", "span"))
    start, end = F.col("span.start"), F.col("span.end")
    # the turns before the window, as many as the history may have, and never the system turn again
    recent = F.slice("turns", F.greatest(start - history_turns, F.col("kept") + 1),
                     F.greatest(F.lit(0), F.least(F.lit(history_turns), start - 1 - F.col("kept"))))
    before = F.element_at("turns", F.greatest(start - 1, F.lit(1)))["total"]
    history = F.filter(recent, lambda t: before - t["total"] + t["tokens"] <= history_tokens)
    system = F.slice("turns", 1, F.when(start > 1, F.col("kept")).otherwise(0))
    chosen = planned.select("conv_id", "window", F.concat(system, history).alias("again"),
                            F.slice("turns", start, end - start + 1).alias("own"))
    rendered = F.transform(F.concat("again", "own"), lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    return chosen.select("conv_id", "window", F.array_join(rendered, "").alias("text"),
                         F.size("again").alias("repeated"), _targets().alias("targets"))


def _spans() -> Column:
    """First and last place of each window's own turns: a turn that no longer fits starts the next window."""
    span = "array<struct<start: int, end: int>>"
    empty = F.struct(F.array().cast(span).alias("done"), F.lit(1).alias("start"), F.lit(0).cast("long").alias("base"))

    def step(state: Column, turn: Column) -> Column:
        place = turn["place"].cast("int")
        full = (turn["total"] - state["base"] > F.col("room")) & (place > state["start"])
        closed = F.array(F.struct(state["start"].alias("start"), (place - 1).alias("end")))
        return F.when(full, F.struct(
            F.concat(state["done"], closed).alias("done"), place.alias("start"),
            (turn["total"] - turn["tokens"]).alias("base"))).otherwise(state)

    return F.aggregate("turns", empty, step, lambda state: F.concat(state["done"], F.array(
        F.struct(state["start"].alias("start"), F.size("turns").alias("end")))))


def _targets() -> Column:
    """Where the assistant's own texts stand in a window's text."""
    span = "array<struct<start: int, end: int>>"
    repeated = F.aggregate("again", F.lit(0), lambda n, t: n + F.length(t["head"]) + F.length(t["body"]) + len(END))

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        found = F.when(turn["target"], F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(
            F.array().cast(span))
        return F.struct((end + len(END)).alias("at"), F.concat(state["spans"], found).alias("spans"))

    return F.aggregate("own", F.struct(repeated.alias("at"), F.array().cast(span).alias("spans")), step,
                       lambda state: state["spans"])


def own_turns(text: str = "text", repeated: str = "repeated") -> Column:
    """Role and text of the turns that a window adds, read from its formatted text."""
    turns = F.split(text, F.lit(r"\Q" + END + r"\E"))
    own = F.slice(turns, F.col(repeated) + 1, F.size(turns) - 1 - F.col(repeated))
    return F.transform(own, lambda turn: F.struct(
        unescape(F.substring_index(F.substring(turn, len(TURN) + 1, 2 ** 31 - 1), TEXT, 1)).alias("role"),
        unescape(F.substring_index(turn, TEXT, -1)).alias("text")))


def target_texts(text: str = "text", targets: str = "targets") -> Column:
    """The texts under a window's loss mask, without escapes."""
    return F.transform(targets, lambda t: unescape(F.substring(text, t["start"] + 1, t["end"] - t["start"])))


def read_back(windows: DataFrame) -> DataFrame:
    """What each conversation's windows teach, read from their text and targets alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break for every turn), ``loss_chars`` and ``loss_sha256`` (all targets in order)
    and ``formatted_chars``.
    """
    read = windows.select("conv_id", "window", own_turns().alias("own"), target_texts().alias("targets"),
                          F.length("text").cast("long").alias("chars"))
    parts = read.select("conv_id", F.size("own").cast("long").alias("n_turns"), "chars", F.struct(
        "window", F.array_join(F.transform("own", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                               "").alias("turns"),
        F.array_join("targets", "").alias("loss")).alias("part"))
    joined = parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list("part")).alias("parts"))
    turns, loss = F.array_join("parts.turns", ""), F.array_join("parts.loss", "")
    return joined.select("conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"),
                         F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                         "formatted_chars")
