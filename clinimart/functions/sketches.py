"""Mergeable approximate distinct counts using HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

from clinimart.functions.names import ColumnLike

# 2^13 registers: a standard error of about 1.2% in at most 8 KB.
SKETCH_PRECISION = 13


def id_sketch(ids: ColumnLike) -> Column:
    return hll_sketch_agg(ids, SKETCH_PRECISION)


def hll_union_estimate(sketches: ColumnLike) -> Column:
    """Merge the sketches in a group and estimate the number of distinct IDs."""
    return hll_sketch_estimate(hll_union_agg(sketches))
