"""Null-safe joins and lookup joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from riskloom.functions.templates import render
from riskloom.runtime import materialize

BROADCAST_BYTES = 32 * 2**20
HOT_KEY_SALTS = 1024
_SALT_COLUMN = "_salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    key_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = expr(
        " AND ".join(
            render("{x} <=> " + alias, key) for key, alias in key_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


class LookupTable:
    """A lookup table with at most one row per key, materialized and sized once for joins with large DataFrames."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.table = materialize(df)
        self.keys = keys
        self.size = (
            self.table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table with a null-safe inner, left or semi join.

        A small lookup table is broadcast. Otherwise both sides are shuffled, and hot keys are salted to spread
        their rows across tasks. Only the lookup rows for hot keys are replicated.
        """
        if self.size <= BROADCAST_BYTES:
            return join_null_safe(rows, broadcast(self.table), self.keys, how)

        hot_keys_df = broadcast(materialize(_allocate_hot_key_salts(rows, self.keys)))
        num_salts = coalesce("_salts", lit(1))
        salted_df = join_null_safe(rows, hot_keys_df, self.keys, "left").select(
            *rows.columns, pmod(xxhash64(*rows.columns), num_salts).alias(_SALT_COLUMN)
        )
        replicated_df = join_null_safe(
            self.table, hot_keys_df, self.keys, "left"
        ).select(
            *self.table.columns,
            explode(sequence(lit(0), num_salts - 1)).alias(_SALT_COLUMN),
        )
        return join_null_safe(
            salted_df, replicated_df.hint("merge"), [*self.keys, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN)


def _allocate_hot_key_salts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Allocate salts in proportion to each key's row count. Fewer than ``HOT_KEY_SALTS`` keys can get more than one."""
    key_counts_df = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    num_salts = ceil(
        col("_rows") * HOT_KEY_SALTS / key_counts_df.agg(F.sum("_rows")).scalar()
    )
    return key_counts_df.select(*keys, num_salts.alias("_salts")).where(
        col("_salts") > 1
    )
