"""All-pairs work split into bounded blocks.

Exact silhouettes and Ward nearest neighbours need every pair of points.
Points are hashed into B blocks of bounded size; each of the B x B block
pairs becomes one group of a co-grouped ``applyInPandas`` whose NumPy code
sees two bounded blocks and emits only per-point results.  Rows are never
paired up as Spark rows, and no task holds more than two blocks.
"""
from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK = 2048


def block_count(n: int, block_size: int = DEFAULT_BLOCK) -> int:
    return max(1, math.ceil(n / block_size))


def paired_sides(left: DataFrame, right: DataFrame, key: str, n_left: int, n_right: int,
                 block_size: int = DEFAULT_BLOCK):
    """Tag both sides with a block-pair id; every (left block, right block) meets once."""
    bl, br = block_count(n_left, block_size), block_count(n_right, block_size)
    lb = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(bl))
    rb = F.pmod(F.xxhash64(F.col(key), F.lit(29)), F.lit(br))
    lside = left.withColumn("_pair", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(br - 1)), lambda j: lb * F.lit(br) + j)))
    rside = right.withColumn("_pair", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bl - 1)), lambda i: i * F.lit(br) + rb)))
    return lside, rside, bl * br
