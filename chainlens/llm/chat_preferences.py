"""Training text for preference learning from pairs of a better and a worse conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
SPANS = "array<struct<start:int,stop:int>>"


def rendered(turns: Column) -> Column:
    """Turns as text: each opened by its role and closed by a mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(CLOSE))), "")


def learned_spans(turns: Column, role: str) -> Column:
    """Places in the rendered text that the loss covers: what ``role`` says, with the closing mark."""

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["role"]) + (len(OPEN) + 1)
        stop = start + F.length(turn["text"]) + len(CLOSE)
        spans = F.concat(state["spans"], F.array(F.struct(start.alias("start"), stop.alias("stop"))))
        return F.struct(stop.alias("at"), F.when(turn["role"] == role, spans).otherwise(state["spans"]).cast(SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(turns, start, step, lambda state: state["spans"])


def common_turns(a: Column, b: Column) -> Column:
    """Number of turns that two conversations share from the start."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    first = F.array_position(F.transform(pairs, lambda p: p["a"].eqNullSafe(p["b"])), F.lit(False)).cast("int")
    return F.when(first > 0, first - 1).otherwise(F.size(pairs))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learned_role: str = LEARNED_ROLE,
) -> DataFrame:
    """One row for each conversation id with its prompt and two completions.

    Both tables hold turns.  The turns that chosen and rejected share from the
    start are rendered once, as ``prompt``; what follows in each becomes
    ``chosen`` and ``rejected``, with ``chosen_spans`` and ``rejected_spans``,
    the character ranges that the loss covers (everything else is masked).  Conversations that
    are equal leave empty completions, and so does the side of one that only
    the other table has.  Turns are ordered by number; equal rows count once,
    different rows of one number follow each other by role and text.  A NULL
    role or text is empty, rows with a NULL id make a conversation of their
    own, and other columns are ignored.
    """

    def side(df: DataFrame, better: bool) -> DataFrame:
        said = F.struct(
            F.col(f"`{turn}`").cast("long").alias("turn"),
            F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
            F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
        )
        return df.select(F.col(f"`{conv_id}`").alias("conv_id"), said.alias("said"), F.lit(better).alias("better"))

    def turns(better: bool) -> Column:
        own = F.sort_array(F.collect_set(F.when(F.col("better") == better, F.col("said"))))
        return F.transform(own, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    pairs = side(chosen, True).unionByName(side(rejected, False)).groupBy("conv_id").agg(turns(True).alias("a"), turns(False).alias("b"))
    pairs = pairs.withColumn("shared", common_turns(F.col("a"), F.col("b")))
    prompt = F.slice("a", F.lit(1), F.col("shared"))
    rest = {name: F.slice(side_of, F.col("shared") + 1, F.size(side_of)) for name, side_of in (("chosen", "a"), ("rejected", "b"))}
    return pairs.select(
        "conv_id",
        rendered(prompt).alias("prompt"),
        *[rendered(turns_of).alias(name) for name, turns_of in rest.items()],
        *[learned_spans(turns_of, learned_role).alias(f"{name}_spans") for name, turns_of in rest.items()],
    )
