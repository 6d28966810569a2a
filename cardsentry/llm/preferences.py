"""Preference pairs for training: shared prompt, then two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _whole(turns: DataFrame, key: str, name: str) -> DataFrame:
    """One row per conversation with its turns in order; repeated rows count once."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set(turn)).alias(name))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n<|end|>\n"))


def _completion(turns: Column, shared: Column, answer_role: str) -> Column:
    """Segments after the prompt; only turns of ``answer_role`` are trained on."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    return F.transform(rest, lambda t: F.struct(_rendered(t).alias("text"), (t["role"] == answer_role).alias("train")))


def preference_pairs(
    chosen: DataFrame, rejected: DataFrame, key: str = "conv_id", answer_role: str = "assistant",
) -> DataFrame:
    """Format chosen and rejected conversations with the same ``key`` as training pairs.

    Both tables hold one row per turn: ``key``, turn, role, text.  The longest run
    of turns equal in role and text on both sides is rendered once as ``prompt``;
    what follows becomes ``chosen`` and ``rejected``, arrays of (text, train)
    whose texts joined in order are the completion.  Returns one row per key found on both sides:
    key, prompt, prompt_turns, chosen, rejected.  Turns follow their number, then role and text; null role or
    text counts as empty, and rows without a key are left out.  Identical
    conversations give two empty completions.  One conversation is one value of
    the result, so it must fit in a row.
    """
    both = _whole(chosen, key, "c").join(_whole(rejected, key, "r"), key)
    alike = F.zip_with("c", "r", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_other = F.array_position(alike, F.lit(False)).cast("int")
    both = both.withColumn("shared", F.when(first_other > 0, first_other - 1).otherwise(F.size("c")))
    return both.select(
        key,
        F.array_join(F.transform(F.slice("c", F.lit(1), F.col("shared")), _rendered), "").alias("prompt"),
        F.col("shared").alias("prompt_turns"),
        _completion(F.col("c"), F.col("shared"), answer_role).alias("chosen"),
        _completion(F.col("r"), F.col("shared"), answer_role).alias("rejected"),
    )
