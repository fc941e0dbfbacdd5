"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.functions.columns import all_of, column, quoted, require_columns
from tabulary.scratch import materialise

MAX_BROADCAST_KEYS = 500_000


def broadcast_if_small(keys_df: DataFrame, key_count: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of short keys if `key_count` is within the limit."""
    return F.broadcast(keys_df) if key_count <= MAX_BROADCAST_KEYS else keys_df


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup` to `df` on identically named keys using null-safe equality.

    Spark broadcasts the lookup if its measured size is small enough. Otherwise the null-safe
    comparison forces a separate shuffle on each side, even when the lookup was just grouped by the
    same keys, which lets adaptive query execution (AQE) split a skewed key across many tasks.
    """
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Semi-join `df` to `keys_df` if the keys can be broadcast; otherwise return `df` unchanged.

    This is only an optimisation: the downstream step must ignore unmatched rows anyway.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return df
    return null_safe_join(df, F.broadcast(keys_df), keys_df.columns, "left_semi")


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    indicator: str = "is_matched",
) -> DataFrame:
    """Left join, keeping differently named keys from both sides and flagging matched rows.

    Null keys match each other, and duplicate keys produce one row per match.
    """
    require_columns(left, left_on)
    require_columns(right, right_on)
    keys = {
        left_key: column(right_key)
        for left_key, right_key in zip(left_on, right_on, strict=True)
    }
    return null_safe_join(
        left, right.withColumns({**keys, indicator: F.lit(True)}), left_on
    ).fillna(False, [indicator])


def inner_join(
    left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str]
) -> DataFrame:
    """Inner join with null-safe equality, keeping each join key once under its left-side name."""
    require_columns(left, left_on)
    require_columns(right, right_on)
    renamed_right = right.withColumnsRenamed(dict(zip(right_on, left_on, strict=True)))
    return null_safe_join(left, renamed_right, left_on, "inner")


def align_on_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine the columns of DataFrames that have one row per key, over the union of their keys.

    A single aggregation replaces a chain of full outer joins, each of which would add a shuffle.
    """
    for df in dfs:
        require_columns(df, keys)
    value_columns = [name for df in dfs for name in df.columns if name not in keys]
    if len(set(value_columns)) < len(value_columns):
        raise ValueError(f"The tables share a column that isn't a key: {value_columns}")
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return unioned.groupBy(*map(quoted, keys)).agg(
        *(F.first(column(name), ignorenulls=True).alias(name) for name in value_columns)
    )


def salt_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_rows: int,
    right_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed keys of a many-to-many join, splitting them into groups of bounded size.

    Adds the salt columns `shard` and `lane` to both DataFrames. A key's left rows are hashed into
    shards of about `left_rows` rows and its right rows into lanes of about `right_rows` rows. Each
    side is replicated across the other's salts, so a left and a right row with equal keys match in
    exactly one (keys, shard, lane). Salts are hashes of the row contents, so they are deterministic
    across task retries.

    AQE splits skewed keys by their size in bytes. Use this when the work grows with the product of
    the two sides and becomes expensive long before either side is large.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_left"))
    )
    skewed_keys = (
        tagged_keys.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("_left") / left_rows).alias("_shards"),
            F.ceil(F.count_if(~F.col("_left")) / right_rows).alias("_lanes"),
        )
        .where("_shards > 1 OR _lanes > 1")
    )
    skewed_key_count = skewed_keys.count()
    if not skewed_key_count:
        default_salts = {"shard": F.lit(0), "lane": F.lit(0)}
        return left.withColumns(default_salts), right.withColumns(default_salts)
    skewed_keys = broadcast_if_small(materialise(skewed_keys), skewed_key_count)

    def add_salts(df: DataFrame, hashed_salt: str, exploded_salt: str) -> DataFrame:
        num_buckets, num_replicas = (
            F.greatest(f"_{salt}s", F.lit(1)).cast("int")
            for salt in (hashed_salt, exploded_salt)
        )
        return null_safe_join(df, skewed_keys, keys).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), num_buckets).cast("int").alias(hashed_salt),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(exploded_salt),
        )

    return add_salts(left, "shard", "lane"), add_salts(right, "lane", "shard")
