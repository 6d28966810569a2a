"""Choose documents so that their tokens follow weights on a tree of groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.storage import stored

# Slices of each leaf's random order whose token sums are added up before rows are looked at.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _group(value: Column) -> Column:
    """Name of a group in the tree: "=" and the value, or an empty name for null."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _slice(value: Column) -> Column:
    """Slice of a random 64-bit value: its highest bits."""
    return F.shiftrightunsigned(value, 65 - SLICES.bit_length())


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 total: float, epochs: int) -> DataFrame:
    """Token budget of every leaf: ``levels`` plus ``budget``.

    ``leaves`` has ``levels``, as named by ``_group``, and ``tokens``.  From the root down, each group's
    budget is divided among its children by weight (1 where none is given).  A
    child can't take more than ``epochs`` times its tokens; what it leaves is
    divided again among its siblings, and only what all of them leave is missing
    from the parent, whose own siblings have then taken it already.  That is
    reached by filling from the top with each child's capacity known: the common
    rate at which children fill is found by sorting them by capacity per weight.
    """
    have = leaves.withColumn("room", F.col("tokens").cast("double") * epochs)
    budget = min(have.agg(F.sum("room")).first()[0] or 0.0, float(total))
    given = None
    for depth in range(1, len(levels) + 1):
        group, name = list(levels[: depth - 1]), levels[depth - 1]
        table = weights.get(name) or {}
        weight = F.lit(1.0)
        if table:
            pairs = [x for k, v in table.items() for x in (F.lit(f"={k}"), F.lit(float(v)))]
            weight = F.coalesce(F.create_map(*pairs)[F.col(name)], F.lit(1.0))
        kids = have.groupBy(*group, name).agg(F.sum("room").alias("room")).withColumn("weight", weight)
        if group:
            kids = kids.join(given, group)
        else:
            kids = kids.withColumn("budget", F.lit(budget))
        # Children that fill up come first; the rest share what is left by weight.
        order = Window.partitionBy(*group).orderBy(F.col("room") / F.col("weight"), name)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        kids = kids.where("weight > 0").withColumn(
            "rate", (F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        full = F.col("room") <= F.col("rate") * F.col("weight")
        level = F.max(F.when(~full, F.col("rate"))).over(Window.partitionBy(*group))
        given = kids.withColumn("level", level).select(
            *group, name, F.when(F.col("level").isNull(), F.col("room")).otherwise(
                F.least("room", F.col("level") * F.col("weight"))).alias("budget"))
    return given


def _planned(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
    share: float, epochs: int, seed: int, id_col: str, tokens: Column | None,
) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` with their leaf and tokens, and for every leaf its budget, whole epochs and the end of the last one."""
    names = [f"_level_{n}" for n in levels]
    size = word_count(F.col("text")) if tokens is None else tokens
    # The caller's columns get numbers for names, so that none clashes with those of the plan.
    placed = docs.select(
        F.col(id_col).alias("id"), *[_group(c).alias(f"_level_{n}") for n, c in levels.items()], size.cast("long").alias("_tokens"),
        *[F.col(f"`{c}`").alias(f"column_{i}") for i, c in enumerate(docs.columns)])
    rows = stored(placed.select("id", *names, "_tokens"), "mixing")
    leaves = stored(rows.groupBy(*names).agg(F.sum("_tokens").alias("tokens")), "leaves")
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * share
    budgets = leaf_budgets(leaves, names, {f"_level_{k}": v for k, v in weights.items()}, total, epochs)
    plan = leaves.join(budgets, names)
    # Whole epochs come first; only the last one is cut.
    plan = plan.withColumn("whole", F.least(F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9), F.lit(epochs))) \
        .withColumn("left", F.col("budget") - F.col("whole") * F.col("tokens"))
    plan = stored(plan.withColumn("leaf", F.xxhash64(*names)), "plan")

    cut = plan.where("left > 0")
    drawn = rows.join(cut, names).select(
        "leaf", "left", "id", "_tokens", F.xxhash64(F.lit(seed), "whole", "id").alias("u")).withColumn("slice", _slice(F.col("u")))
    sums = drawn.groupBy("leaf", "slice").agg(F.sum("_tokens").alias("n"), F.first("left").alias("left"))
    upto = Window.partitionBy("leaf").orderBy("slice")
    # The slice in which the budget ends, and what is left at its start.
    last = sums.withColumn("sum", F.sum("n").over(upto)).where("sum > left").groupBy("leaf").agg(
        F.min_by(F.struct("slice", (F.col("left") - F.col("sum") + F.col("n")).alias("open")), "slice").alias("at")
    ).select("leaf", "at.slice", "at.open")
    inside = drawn.select("leaf", "slice", "id", "_tokens", "u").join(last, ["leaf", "slice"]).withColumn(
        "sum", F.sum("_tokens").over(Window.partitionBy("leaf", "slice").orderBy("u", "id")))
    # The first row that no longer fits ends the leaf; it is taken if the sum is then closer to the budget.
    over, under = F.col("sum") - F.col("open"), F.col("open") - F.col("sum") + F.col("_tokens")
    ends = inside.where("sum > open").withColumn("taken", over < under).withColumn("unused", F.when(over < under, -over).otherwise(under)) \
        .groupBy("leaf").agg(F.min(F.struct("slice", "u", "id", "taken", "unused")).alias("at"))
    ends = stored(ends.select("leaf", F.struct("at.slice", "at.u", "at.id").alias("end"), F.col("at.taken").alias("end_taken"),
                              F.col("at.unused").alias("end_unused")), "ends")
    return placed, plan.join(ends, "leaf", "left")


def unused_budgets(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
    share: float = 0.8, epochs: int = 1, seed: int = 0, id_col: str = "doc_id", tokens: Column | None = None,
) -> DataFrame:
    """What ``mix_sources`` leaves unused with the same arguments: the levels, budget and unused tokens of every leaf.

    Levels are named as in the tree: "=" and the value, or empty for null.  A leaf
    that exceeds its budget has a negative number.
    """
    _, plan = _planned(docs, levels, weights, share, epochs, seed, id_col, tokens)
    rest = F.when(F.col("left") > 0, F.coalesce("end_unused", F.col("left") - F.col("tokens"))).otherwise(0.0)
    return plan.select(*[F.col(f"_level_{n}").alias(n) for n in levels], "budget", rest.alias("unused"))


def mix_sources(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
    share: float = 0.8, epochs: int = 1, seed: int = 0, id_col: str = "doc_id", tokens: Column | None = None, report: bool = True,
) -> DataFrame:
    """Rows of ``docs`` that meet target weights, with ``epoch`` and ``tokens``.

    ``levels`` names the tree's levels from the root down, each with a column
    that places a row; null is a group of its own.  ``weights`` holds weights by
    level and value.  ``share`` of all tokens is divided by ``leaf_budgets``.
    Every leaf has an endless row order: all its rows in a random order drawn
    from ``seed`` and the epoch number, epoch after epoch, up to ``epochs``.  The
    run from its start that ends closest to the budget is selected, so a larger
    budget only adds rows.  A row is repeated if its leaf needs several epochs.  Rows
    without tokens go with the first epoch.  ``tokens`` defaults to the number of words of column text.

    Columns of ``docs`` keep their names and values, whatever they are called, but
    ``epoch`` and ``tokens`` take the place of columns with these names.  Without
    ``report`` these two are not added.
    """
    names = [f"_level_{n}" for n in levels]
    placed, plan = _planned(docs, levels, weights, share, epochs, seed, id_col, tokens)
    u = F.xxhash64(F.lit(seed), "whole", "id")
    out = placed.join(plan.select(*names, "whole", "left", "end", "end_taken"), names)
    here = F.struct(_slice(u).alias("slice"), u.alias("u"), F.col("id"))
    inside = F.col("end").isNull() | (here < F.col("end")) | (F.col("end_taken") & (here == F.col("end")))
    again = F.when((F.col("left") > 0) & inside, 1).otherwise(0)
    times = (F.col("whole") + again).cast("int")
    added = [F.col("epoch"), F.col("_tokens").alias("tokens")] if report else []
    own = [F.col(f"column_{i}").alias(c) for i, c in enumerate(docs.columns) if not report or c.lower() not in ("epoch", "tokens")]
    return out.withColumn("_times", F.when(F.col("_tokens") == 0, F.greatest(F.least(times, F.lit(1)), F.lit(1))).otherwise(times)) \
        .where("_times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1))) \
        .select(*own, *added)
