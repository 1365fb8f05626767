"""Helpers for distributing work: size-based partitioning, salted joins for skewed keys, and model broadcasts."""

import math
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.values import total

SALT = "_salt"

# Blocks may shrink to this fraction of their target size to increase parallelism.
MIN_BLOCK_FRACTION = 1 / 16


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def block_count(spark: SparkSession, total_size: int, block_size: int) -> int:
    """Return how many blocks to split ``total_size`` into so that they average at most ``block_size``."""
    parallelism = min(
        shuffle_partitions(spark),
        math.ceil(total_size / (block_size * MIN_BLOCK_FRACTION)),
    )
    return max(1, math.ceil(total_size / block_size), parallelism)


def hash_block_id(num_blocks: int, *keys: Column | str) -> Column:
    """Hash the keys to a block id in ``[0, num_blocks)``, keeping partitioning deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_blocks)).cast("int")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(total(F.octet_length("text"))).first()[0]


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: Column | str
) -> DataFrame:
    """Left-join a lookup table with one row per key, using salting to avoid skew without a broadcast.

    Rows are salted with the hash of ``salt_by``, and each lookup row is replicated once per salt value
    present for its key. ``df`` is scanned twice, the first time for ``join_key`` and ``salt_by`` only.
    """
    salted_df = df.withColumn(
        SALT, hash_block_id(shuffle_partitions(df.sparkSession), salt_by)
    )
    salted_lookup = salted_df.select(join_key, SALT).distinct().join(lookup, join_key)
    return salted_df.join(salted_lookup.hint("merge"), [join_key, SALT], "left").drop(
        SALT
    )


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object and its code via cloudpickle. A plain broadcast would need this package on executors."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
