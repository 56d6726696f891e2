"""Per-cell percentile ranks of indicator series.

A non-NULL value x in a series of n non-NULL values gets
``(count(v < x) + (count(v = x) + 1) / 2) / n``: the average rank of its
ties divided by n, in (0, 1].  Spark's ``percent_rank`` and ``cume_dist``
define different numbers.

A cell's history is bounded by the length of the record, so each cell is ranked
as one group.  Its columns are sorted on their own there: the wide rows move and
are sorted once, by cell, however many indicators they have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.schema import CELL, SENTINEL


def percentile_rank(df: DataFrame, columns: list[str], by: list[str] = CELL) -> DataFrame:
    """Replace each of ``columns`` by its percentile within the ``by`` group.

    NULL stays NULL; an all-NULL series stays NULL; seasons are not separated.
    Steps that need the rows spread by cell come first: Spark does not know that the result still is.
    """
    def rank(cell: pa.Table) -> pa.Table:
        for c in columns:
            known = cell[c].is_valid().to_numpy()
            x = cell[c].drop_null().to_numpy()
            ordered, share = np.sort(x), np.zeros(len(known))
            share[known] = (np.searchsorted(ordered, x) + np.searchsorted(ordered, x, "right") + 1) / (2.0 * max(1, len(x)))
            cell = cell.set_column(cell.schema.get_field_index(c), c, pa.array(share, mask=~known))
        return cell
    fields = [T.StructField(f.name, T.DoubleType() if f.name in columns else f.dataType) for f in df.schema.fields]
    return df.groupBy(*by).applyInArrow(rank, T.StructType(fields))


def mask_missing(df: DataFrame, columns: list[str], sentinel: float = SENTINEL) -> DataFrame:
    """Values exactly equal to the sentinel become NULL; the row is kept."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(sentinel)) for c in columns})


def to_percentile(df: DataFrame, columns: list[str], by: list[str] = CELL,
                  sentinel: float = SENTINEL) -> DataFrame:
    """Mask the sentinel, then rank each column along time within each cell."""
    return percentile_rank(mask_missing(df, columns, sentinel), columns, by)
