"""Encode categorical and numeric features as a numeric feature matrix."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from segmentry.functions.sql_text import double, finite, quote, text
from segmentry.operators.columns import select_columns, with_formulas
from segmentry.operators.encoding import UNKNOWN_CODE, OrdinalEncoder, fit_ordinal
from segmentry.operators.missing import replace_infinite
from segmentry.operators.scaling import Scaler
from segmentry.session import run_concurrently


@dataclass(frozen=True)
class MatrixEncoder:
    """A fitted model that combines ``ordinal_encode``, ``cap_infinite`` and ``minmax_scale``.

    Stores the category dictionaries, which can be arbitrarily large, and the finite range of every
    feature, including encoded ones. Each range's maximum is also the cap for positive infinity.
    """

    codes: OrdinalEncoder
    ranges: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], categories: Sequence[str]
    ) -> "MatrixEncoder":
        """Fit on the training data; ``categories`` lists the categorical columns in ``features``.

        An encoded column's range is derived from its cardinality, so fitting encodes no rows.
        """

        def range_expr(column: str) -> str:
            if column in categories:
                return f"array(min(IF({quote(column)} IS NULL, {UNKNOWN_CODE}, 0)))"
            return f"array(min({finite(column)}), max({finite(column)}))"

        encoder, range_row = run_concurrently(
            train.sparkSession,
            lambda: fit_ordinal(train, categories),
            train.selectExpr(*map(range_expr, features)).first,
        )
        ranges = dict(zip(features, range_row, strict=True))
        return cls(
            encoder,
            ranges | {c: [*ranges[c], size - 1] for c, size in encoder.sizes().items()},
        )

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Encode, cap and scale the features. With a ``suffix``, the original columns are kept."""
        numeric_exprs = {
            c + suffix: quote(c)
            for c in self.ranges
            if c not in self.codes.dictionaries
        }
        encoded = self.codes.transform(with_formulas(df, numeric_exprs), suffix)
        caps, scales = {}, {}
        for column, (low, high) in self.ranges.items():
            caps[column + suffix] = high
            scales[column + suffix] = (low, 1 if low in (None, high) else high - low)
        return Scaler(scales).transform(replace_infinite(encoded, caps))

    def coverage(self, df: DataFrame) -> DataFrame:
        """Count each feature's missing, unseen and out-of-range values in one pass.

        ``n_unseen`` counts unknown categories, or values of a numeric feature that had no finite
        training value. ``n_below`` and ``n_above`` count values outside the training range, which
        may be scaled outside [0, 1].
        """

        def counts_expr(column: str) -> str:
            value = quote(column)
            if column in self.codes.dictionaries:
                is_unseen = f"{quote(f'{column}__code')} < 0"
                is_below = "false"
                is_above = "false"
            else:
                value = f"nanvl(double({value}), NULL)"
                low, high = map(double, self.ranges[column])
                is_unseen = f"{low} IS NULL"
                is_below = f"{value} < {low}"
                is_above = f"{value} > {high}"
            return f"""struct(
                {text(column)} AS column_name, count(*) AS n_rows,
                count_if({value} IS NULL) AS n_missing,
                count_if({value} IS NOT NULL AND {is_unseen}) AS n_unseen,
                count_if({is_below}) AS n_below, count_if({is_above}) AS n_above
            )"""

        encoded = self.codes.transform(select_columns(df, list(self.ranges)), "__code")
        features_expr = f"array({', '.join(map(counts_expr, self.ranges))}) AS features"
        return encoded.selectExpr(features_expr).selectExpr("inline(features)")
