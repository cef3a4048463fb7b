"""Range join: match a number to the narrowest range that contains it. Ranges may overlap.

Spark runs a join on `BETWEEN` alone as a nested loop join. Binning values into fixed-width grid
cells adds an equi-join key to hash on.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
)

from sitemill.operators.joins import lookup_join
from sitemill.operators.ranking import first_per_key


def join_narrowest_range(
    df: DataFrame,
    value_col: str,
    ranges: DataFrame,
    bounds: tuple[str, str],
    range_id: str,
    grid: range,
) -> DataFrame:
    """Left join each row to the narrowest range whose inclusive `bounds` contain its `value_col`.

    Ties go to the lowest `range_id`. `grid` must span all possible values, and its step is the
    cell width. Overlapping ranges are resolved before the join, so each row has at most one
    match and the large side never fans out.
    """
    value = col(value_col)
    in_segment = (value >= col("_from")) & (value < col("_until"))
    segments = _build_disjoint_segments(ranges, bounds, range_id, grid)
    joined = df.join(
        segments, (_grid_cell(value, grid) == col("_cell")) & in_segment, "left"
    )
    return joined.drop("_cell", "_from", "_until")


def _build_disjoint_segments(
    ranges: DataFrame, bounds: tuple[str, str], range_id: str, grid: range
) -> DataFrame:
    """Split each cell at range boundaries and assign each segment its narrowest covering range."""
    range_start, range_end = map(col, bounds)
    low = greatest(range_start, lit(grid.start))
    high = least(range_end, lit(grid.stop - 1))
    cells = sequence(_grid_cell(low, grid), _grid_cell(high, grid))
    binned_ranges = ranges.filter(low <= high).withColumn("_cell", explode(cells))
    cell_start = col("_cell") * grid.step
    boundaries = array(
        greatest(low, cell_start), least(high + 1, cell_start + grid.step)
    )
    segments = (
        binned_ranges.select("_cell", explode(boundaries).alias("_from"))
        .distinct()
        .withColumn(
            "_until", lead("_from").over(Window.partitionBy("_cell").orderBy("_from"))
        )
    )
    is_covered = (low <= col("_from")) & (col("_until") <= high + 1)
    width = range_end.cast("decimal(20,0)") - range_start
    covering_ranges = lookup_join(segments, binned_ranges, "_cell").filter(is_covered)
    return first_per_key(covering_ranges, ["_cell", "_from"], [width, range_id])


def _grid_cell(value: Column, grid: range) -> Column:
    return floor(value / grid.step)
