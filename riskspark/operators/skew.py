"""Hot key detection and skew-aware joins."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskspark.functions.values import column, total
from riskspark.sources.scratch import materialise

MAX_BROADCAST_BYTES = 64 * 2**20

# A key with at least this share of the rows is hot, so there are at most 10,000 hot keys.
HOT_KEY_SHARE = 1e-4
SALT_BUCKETS_PER_HOT_KEY = 8


def find_hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the keys with at least ``min_share`` of the non-null-key rows (at most ``1 / min_share`` keys).

    Counting every key would shuffle one row per key. Instead, the first scan counts rows in a fixed
    number of hash buckets, and the second counts only the keys in buckets large enough to contain a
    hot key (Park, Chen and Yu, 1995). The result is exact and contains the key column, ``row_count``
    and ``total_rows``.
    """
    bucket = F.pmod(
        F.xxhash64(key), F.lit(math.ceil(SALT_BUCKETS_PER_HOT_KEY / min_share))
    )
    bucketed_keys = df.filter(F.col(key).isNotNull()).select(
        key, bucket.alias("_bucket")
    )
    bucket_counts = materialise(
        bucketed_keys.groupBy("_bucket").agg(F.count("*").alias("row_count"))
    )
    total_rows = bucket_counts.agg(total("row_count")).first()[0]
    is_frequent = F.col("row_count") / max(total_rows, 1) >= min_share
    return (
        bucketed_keys.join(
            F.broadcast(bucket_counts.filter(is_frequent)), "_bucket", "left_semi"
        )
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .filter(is_frequent)
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )


def can_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame to estimate its size, and return whether it is small enough to broadcast."""
    text_bytes = [
        total(F.octet_length(column(field.name).cast("string")))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    estimated_bytes = sum(text_bytes, F.count("*") * 8 * len(df.columns))
    return df.agg(estimated_bytes).first()[0] <= MAX_BROADCAST_BYTES


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Left- or inner-join a potentially skewed fact table to a lookup table with one row per key.

    A small lookup table is broadcast in full. Otherwise only its hot-key rows are broadcast, so fact
    rows with a hot or null key avoid a shuffle while the rest use a shuffle join.
    Passing ``hot_keys`` skips the two scans needed to detect them.
    """
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    hot_keys = (
        find_hot_keys(facts, key, HOT_KEY_SHARE) if hot_keys is None else hot_keys
    )
    is_hot = F.col(key).isin(
        [row[key] for row in hot_keys.select(key).dropna().collect()]
    )
    is_hot_or_null = F.col(key).isNull() | is_hot
    broadcast_joined = facts.filter(is_hot_or_null).join(
        F.broadcast(lookup.filter(is_hot)), key, how
    )
    return broadcast_joined.unionByName(
        facts.filter(~is_hot_or_null).join(lookup, key, how)
    )
