"""A salted many-to-many join that distributes each key's output across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wardmart.scratch import ScratchSpace

RIGHT_ROWS_PER_SHARD = 200


def sharded_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Inner join on ``join_keys``, salting keys that are skewed on both sides.

    Adaptive query execution detects skew by input size, so it misses keys with small input but high
    fan-out. Each key's right rows are hashed into shards, and its left rows replicated to each one.
    """
    join_keys = list(join_keys)
    num_shards = ceil(count("*") / RIGHT_ROWS_PER_SHARD).alias("_shards")
    shard_counts = scratch.pin(right.groupBy(*join_keys).agg(num_shards))
    salted_right = right.join(shard_counts, join_keys).withColumn(
        "_shard", pmod(xxhash64(*right.columns), col("_shards")) + 1
    )
    replicated_left = left.join(shard_counts, join_keys).withColumn(
        "_shard", explode(sequence(lit(1), "_shards"))
    )
    return replicated_left.join(
        salted_right.hint("merge"), [*join_keys, "_shards", "_shard"]
    ).drop("_shards", "_shard")
