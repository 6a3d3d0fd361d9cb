"""Reproducible train, validation and test splits.

Each row's assignment is stored in the ``split`` column and derived from a hash of the seed and the
row's key. It is independent of row order, file layout and task retries.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.scalar import seeded_md5
from segmentry.functions.sql_text import as_column
from segmentry.operators.filters import segment_by_value
from segmentry.operators.quantiles import runs_at_ranks

SPLITS = ("train", "validate", "test")
IS_TRAIN = "split = 'train'"


def assign_split(
    df: DataFrame, key: str, seed: int, test: float = 0.2, validate: float = 0.3
) -> DataFrame:
    """Hold out about ``test`` of the rows, then about ``validate`` of the rest, without a shuffle.

    A row's hash is the first eight hex digits of the MD5 of ``<seed>:<key>``, treated as a fraction
    of 2^32. The lowest hash range is assigned to test and the next to validate, so assignments
    remain stable as the table grows.
    """
    test_frac, validate_frac = _to_fractions(test, validate)
    holdout_frac = test_frac + (1 - test_frac) * validate_frac
    validate_start, train_start = (
        math.ceil(frac * 2**32) for frac in (test_frac, holdout_frac)
    )
    key_hash = F.conv(F.substring(seeded_md5(seed, key), 1, 8), 16, 10).cast("bigint")
    # A single bucket over the validation range separates all three splits while hashing only once.
    bucket = F.width_bucket(
        key_hash, F.lit(validate_start - 0.75), F.lit(train_start - 0.25), 1
    )
    return df.withColumn(
        "split", F.get(F.lit(["test", "validate", "train"]), bucket.cast("int"))
    )


def assign_exact_split(
    df: DataFrame, key: str, seed: int, test: float = 0.2, validate: float = 0.3
) -> DataFrame:
    """Assign splits like ``assign_split``, but with exact holdout sizes (rounded up).

    ``key`` must be unique. To avoid a global sort, the two boundary hashes are found by scanning
    the key column, and each row's hash is then compared against them.
    """
    test_frac, validate_frac = _to_fractions(test, validate)
    n_test = _ceil_share_expr(test_frac, "n")
    ranks = [
        n_test,
        f"({n_test} + {_ceil_share_expr(validate_frac, f'(n - {n_test})')})",
    ]

    key_col = as_column(key)
    key_hash = F.shiftright(F.xxhash64(F.lit(seed), key_col), 11).cast("double")
    hashes_df = df.select(
        F.expr("explode(array(0)) AS _table"), key_hash.alias("value")
    )
    runs = runs_at_ranks(hashes_df, ["_table"], ranks)
    runs = runs.selectExpr("*", f"array({', '.join(ranks)}) AS ranks").collect()

    def is_before_boundary(boundary_index: int) -> Column:
        for run in runs:
            tie_offset = run.ranks[boundary_index] - run["_before"]
            if tie_offset == 0:
                return key_hash < run.value
            if 0 < tie_offset < run["_size"]:
                tied_keys_df = (
                    df.filter(key_hash == run.value).select(key_col).orderBy(key_col)
                )
                (boundary_key,) = tied_keys_df.offset(tie_offset).first()
                return (key_hash < run.value) | (
                    (key_hash == run.value) & (key_col < boundary_key)
                )
        return F.lit(True)

    split = (
        F.when(is_before_boundary(0), "test")
        .when(is_before_boundary(1), "validate")
        .otherwise("train")
    )
    return df.withColumn("split", split)


def split_tables(df: DataFrame) -> dict[str, DataFrame]:
    """Return the train, validate and test DataFrames by name, without the ``split`` column."""
    return {
        name: split_df.drop("split")
        for name, split_df in segment_by_value(df, "split", SPLITS).items()
    }


def _to_fractions(*values: float) -> list[Fraction]:
    if not all(0 <= value <= 1 for value in values):
        raise ValueError("Held-out shares lie between 0 and 1")
    return [Fraction(value).limit_denominator(100_000) for value in values]


def _ceil_share_expr(frac: Fraction, total: str) -> str:
    return f"(({total} * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator})"
