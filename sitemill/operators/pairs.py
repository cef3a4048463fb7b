"""Self-joins that distribute large groups across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, pmod, sequence

from sitemill.operators.joins import with_group_totals


def tiled_self_join(
    df: DataFrame, group_col: str, member_col: str, tile_size: int
) -> DataFrame:
    """Return row pairs within each group, with suffix `_a` for the lower `member_col` and `_b` for the higher.

    Each group is split into tiles of about `tile_size` rows, and each pair of tiles gets its own
    join key. This distributes the work but doesn't reduce it, so callers should first filter out
    rows that can't appear in the result. Filters on the pairs are pushed into the join.
    """
    with_sizes = with_group_totals(df, [group_col], _size=count("*")).filter(
        "_size > 1"
    )
    num_tiles = ceil(col("_size") / tile_size).cast("int")
    row_tile = pmod(F.hash(member_col), num_tiles)
    other_tile = explode(sequence(lit(0), num_tiles - 1))
    tiled = with_sizes.select(*df.columns, row_tile, other_tile)
    cols_a, cols_b = (
        [name if name == group_col else f"{name}_{side}" for name in df.columns]
        for side in "ab"
    )
    pairs = tiled.toDF(*cols_a, "_tile_a", "_tile_b").join(
        tiled.toDF(*cols_b, "_tile_b", "_tile_a").hint("merge"),
        [group_col, "_tile_a", "_tile_b"],
    )
    return pairs.filter(col(f"{member_col}_a") < col(f"{member_col}_b")).drop(
        "_tile_a", "_tile_b"
    )
