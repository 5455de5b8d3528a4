"""Preference examples for training: one prompt and two completions that differ.

The turns that a chosen and a rejected conversation share at their beginning are rendered once, as the
prompt; what follows becomes the two completions, in parts that say which text the model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )

    def once(ordered: Column) -> Column:
        """Repeated rows count once; turns without a number may well say the same."""
        return F.filter(ordered, lambda t, k: t["unnumbered"] | (k == 0) | ~F.get(ordered, k - 1).eqNullSafe(t))

    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("ordered"))
    return turns.select("conv_id", F.transform(once(F.col("ordered")), lambda t: F.struct(t["role"], t["text"])).alias(name))


def _heading(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), turn["role"], F.lit("\n"))


def _completion(turns: Column) -> Column:
    """Each turn as its heading, never trained on, and its text, trained on if the assistant says it."""
    part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(
        F.transform(turns, lambda t: F.array(part(_heading(t), F.lit(False)), part(F.concat(t["text"], F.lit(END)), t["role"] == "assistant")))
    )


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the conversations of two tables (`conv_id`, `turn`, `role`, `text`) by `conv_id`.

    Returns `conv_id`, `shared_turns`, `prompt` and the completions `chosen` and `rejected`, each an
    array of (`text`, `trained`) parts whose texts in a row are the completion. Conversations that only
    one table has, or without an id, give no example; equal ones give two empty completions. Turns
    without a number come last, a null role counts as the user's, a null text as empty.
    """
    both = _turns(chosen, "good").join(_turns(rejected, "bad"), "conv_id")
    # A turn beyond the end of either conversation is null, so the first difference always exists.
    places = F.sequence(F.lit(0), F.greatest(F.size("good"), F.size("bad")))
    same = lambda i: F.coalesce(F.get("good", i) == F.get("bad", i), F.lit(False))
    shared = F.get(F.filter(places, lambda i: ~same(i)), F.lit(0))
    rest = lambda turns: _completion(F.slice(turns, F.col("shared_turns") + 1, F.size(turns)))
    return both.withColumn("shared_turns", shared).select(
        "conv_id",
        "shared_turns",
        F.array_join(F.transform(F.slice("good", F.lit(1), F.col("shared_turns")), lambda t: F.concat(_heading(t), t["text"], F.lit(END))), "").alias("prompt"),
        rest(F.col("good")).alias("chosen"),
        rest(F.col("bad")).alias("rejected"),
    )
