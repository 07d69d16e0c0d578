"""Dense surrogate keys 1..N in a given order, without a single-partition window.

``row_number() over (order by ...)`` without a partition moves every row to one task. Here the rows are
range-partitioned and sorted by the ordering key once, and stored with their partition's number and their
place in it. Counts per partition, read from the stored copy, give each partition its offset. So the input
is evaluated once, a lost executor can't renumber anything, and there is no limit on partitions. The result
reads the stored copy and adds the key on the way, so it needn't be stored again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_folder

_PLACE = "_key_place"
#: monotonically_increasing_id has the partition above these bits and the row's place in it below.
_PLACE_BITS = 33


def with_dense_key(df: DataFrame, key: str, order_by: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Add ``key`` (bigint) numbering rows 1..N in ``order_by`` order, as the first column.

    ``order_by`` must be unique over ``df``, as the staging contracts guarantee for natural keys; NULLs come
    first. ``ranges`` defaults to the session's shuffle partition count. The rows are written to the
    session's shared folder when this is called.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    number = F.monotonically_increasing_id()
    path = f"{shared_folder(spark)}/keyed-{uuid.uuid4().hex}"
    (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
     .withColumn(_PLACE, number).write.parquet(path))
    stored = spark.read.parquet(path)
    # One number per partition comes to the caller, however many rows there are.
    sizes = dict(stored.groupBy(F.shiftright(_PLACE, _PLACE_BITS)).count().collect())
    before = ",".join(map(str, accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)))
    offsets = F.split(F.lit(before), ",").cast("array<long>")  # folded to a constant when the query is planned
    number = F.get(offsets, F.shiftright(_PLACE, _PLACE_BITS).cast("int")) + F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)) + 1
    return stored.select(number.alias(key), *df.columns)
