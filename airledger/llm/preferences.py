"""Format pairs of preferred and rejected conversations for preference training.

Both conversations usually share their first turns. The longest common prefix
of turns is rendered once as the prompt; what follows becomes two completions,
split into segments that say whether a model is trained on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def _plain(text: Column) -> Column:
    """Text in which no turn marker can appear; null counts as empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), _plain(turn["role"]), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn["text"]), F.lit(TURN_END + "\n"))


def _segments(turns: Column) -> Column:
    """Headers and other roles' turns are masked, the trained role's text is not."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
                F.struct(
                    _body(t).alias("text"),
                    F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False)).alias("trained"),
                ),
            ),
        )
    )


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One training example per conv_id found in either table (conv_id, turn, role, text).

    Returns conv_id, n_common_turns, prompt, chosen and rejected (arrays of
    text and trained). Turns follow their number, a null one first; repeated
    rows count once, rows without conv_id belong to no conversation, and a side
    that is missing has no segments. Other columns are ignored.
    """
    turn = F.struct("turn", "role", "text")
    sides = [
        df.select("conv_id", turn.alias("said"), F.lit(side).alias("side"))
        for side, df in (("chosen", chosen), ("rejected", rejected))
    ]
    rows = sides[0].unionByName(sides[1]).filter(F.col("conv_id").isNotNull())
    turns = rows.groupBy("conv_id").agg(
        *[
            F.array_sort(F.collect_set(F.when(F.col("side") == side, F.col("said")))).alias(side)
            for side in ("chosen", "rejected")
        ]
    )
    same = F.zip_with(
        "chosen",
        "rejected",
        lambda a, b: a.isNotNull()
        & b.isNotNull()
        & a["role"].eqNullSafe(b["role"])
        & a["text"].eqNullSafe(b["text"]),
    )
    first_other = F.array_position(same, False)
    common = F.when(first_other > 0, first_other - 1).otherwise(F.size(same)).cast("int")
    split = turns.withColumn("n_common_turns", common)
    rest = {
        side: F.slice(side, F.col("n_common_turns") + 1, F.greatest(F.size(side), F.lit(1)))
        for side in ("chosen", "rejected")
    }
    shared = F.slice("chosen", F.lit(1), F.col("n_common_turns"))
    return split.select(
        "conv_id",
        "n_common_turns",
        F.array_join(F.transform(shared, lambda t: F.concat(_header(t), _body(t))), "").alias("prompt"),
        _segments(rest["chosen"]).alias("chosen"),
        _segments(rest["rejected"]).alias("rejected"),
    )
