"""Order-dependent helpers that avoid single-task windows and unchecked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per numbering block; a block is the largest group any one task sorts.
DEFAULT_BLOCK_SIZE = 1 << 17
# Lookup tables are broadcast only below this many rows.
BROADCAST_MAX_ROWS = 2_000_000


def dense_index(
    df: DataFrame,
    group_cols: Sequence[str],
    seq_col: str,
    name: str,
    start: int = 0,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Number rows start, start+1, ... in (group_cols, seq_col) order with no gaps.

    ``seq_col`` is an integral position within its group (a line number, for
    example).  Rows are cut into blocks of ``block_size`` consecutive positions;
    each block is numbered by its own small window, and blocks are offset by the
    running count of the blocks before them.  No task ever sorts more than one
    block, however large one file or load is, and no global window is needed.
    """
    keys = [*group_cols, "_blk"]
    blocked = df.withColumn("_blk", F.floor(F.col(seq_col) / F.lit(block_size)).cast("long"))
    sizes = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # One row per block: tiny next to the data, so a single ordered window is fine here.
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inner = F.row_number().over(Window.partitionBy(*keys).orderBy(seq_col)) - 1
    return (
        blocked.withColumn("_inner", inner)
        .join(offsets, keys, "inner")
        .withColumn(name, (F.col("_off") + F.col("_inner") + F.lit(start)).cast("long"))
        .drop("_blk", "_inner", "_off")
    )


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Beyond the limit the join falls back to a shuffle join chosen by Catalyst.
    Use it for lookup tables whose size does not grow with the transactions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
