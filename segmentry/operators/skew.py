"""Hot key detection and skew-aware joins."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from segmentry.functions.sql_text import quote
from segmentry.session import get_shuffle_partitions

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 20_000

# Maximum number of lookup rows to broadcast across all hot keys.
MAX_BROADCAST_PARTNERS = 100_000

# Expected number of sampled rows for a key at the hot threshold; sets the sampling fraction.
_SAMPLE_SIZE = 100


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a set of key columns, including null.

    ``is_hot`` identifies hot keys by hash. ``may_match`` is true for every row that can join to a
    hot key, and is simple enough for predicate pushdown. Which keys are classified as hot affects
    only the execution strategy, never the result.
    """

    columns: Sequence[str]
    count: int
    is_hot: Column
    may_match: Column

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> "HotKeys":
        """Detect hot keys in one scan of the key columns, shuffling only a sample.

        The limit allows at least four hot keys per shuffle partition, so any key it excludes
        accounts for less than a quarter of an average task's rows.
        """
        key_types = {quote(c): df.schema[c].dataType for c in columns}
        cast_keys = ", ".join(
            f"try_cast({c} AS {dtype.simpleString()})" for c, dtype in key_types.items()
        )
        fraction = min(1.0, _SAMPLE_SIZE / HOT_KEY_ROWS)
        sample_df = df.selectExpr(*key_types).sample(fraction, seed=0)
        counts_df = sample_df.groupBy(*key_types).agg(F.count("*").alias("_rows"))
        hot_keys_df = counts_df.filter(f"_rows > {fraction * HOT_KEY_ROWS}").orderBy(
            F.desc("_rows")
        )
        max_keys = max(1000, 4 * get_shuffle_partitions(df.sparkSession))
        hot_keys = (
            hot_keys_df.limit(max_keys)
            .selectExpr(*key_types, f"xxhash64({cast_keys})")
            .collect()
        )

        is_hot = _in_list_expr(f"xxhash64({cast_keys})", (row[-1] for row in hot_keys))
        pushdown_filters = [
            _in_list_expr(key, (row[i] for row in hot_keys))
            for i, (key, dtype) in enumerate(key_types.items())
            if isinstance(dtype, IntegralType)
        ]
        return cls(
            columns,
            len(hot_keys),
            F.expr(is_hot),
            F.expr(" AND ".join(["true", *pushdown_filters])),
        )

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Select hot-key rows with a filter that supports pushdown. Assumes non-null keys."""
        return df.filter(self.may_match & self.is_hot)

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Perform an inner or left join, handling hot-key rows separately to avoid their shuffle."""
        non_hot_df = df.filter(~self.is_hot).join(lookup_df, list(self.columns), how)
        if not self.count:
            return non_hot_df
        return non_hot_df.unionByName(
            self.join_in_place(df.filter(self.is_hot), lookup_df, how)
        )

    def join_in_place(
        self, hot_df: DataFrame, lookup_df: DataFrame, how: str
    ) -> DataFrame:
        """Join hot-key rows without a shuffle by broadcasting only the matching lookup rows.

        Falls back to Spark's own skew handling if ``lookup_df`` has too many matches to broadcast.
        """
        hot_lookup_df = self.rows_of(lookup_df)
        if hot_lookup_df.count() <= MAX_BROADCAST_PARTNERS:
            hot_lookup_df = F.broadcast(hot_lookup_df)
        return hot_df.join(hot_lookup_df, list(self.columns), how)


def _in_list_expr(expr: str, values: Iterable[int | None]) -> str:
    literals = ", ".join(f"{value}L" for value in sorted(set(values) - {None}))
    return f"{expr} IN ({literals})" if literals else "false"
