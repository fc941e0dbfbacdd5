"""Ordinal encoding, feature assembly and deterministic row shuffling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulary.functions.columns import column, array_literal, quoted, require_columns
from tabulary.functions.numbers import null_if_nan
from tabulary.operators.joins import null_safe_join
from tabulary.operators.projections import columns_of_type, fill_nulls, select_fields
from tabulary.operators.ranking import with_row_number

# Columns with more distinct values than this use a lookup join instead of an inline expression.
MAX_INLINE_VALUES = 256


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encodes strings as their 0-based index in the training categories, sorted by code point.

    Unseen values are encoded as the number of categories. Missing values become 0.

    Attributes:
        inline: The sorted categories of each low-cardinality column.
        joined: The category count of each high-cardinality column.
        codes: A lookup table (`feature`, `value`, `code`) for the high-cardinality columns.
    """

    inline: dict[str, list[str]]
    joined: dict[str, int]
    codes: DataFrame | None = None

    @classmethod
    def fit(
        cls, train: DataFrame, names: Sequence[str], max_inline: int = MAX_INLINE_VALUES
    ) -> "OrdinalEncoder":
        """Fit an encoder to the string columns in `names`."""
        string_cols = columns_of_type(select_fields(train, names), "string")
        if not string_cols:
            return cls({}, {})
        categories = {name: [] for name in string_cols}
        # Spark applies the rank limit map-side, before the window shuffle.
        rank = F.row_number().over(Window.partitionBy("feature").orderBy("value"))
        ranked = _distinct_values(train, string_cols).withColumn("rank", rank)
        for feature, value, _ in ranked.where(
            F.col("rank") <= max_inline + 1
        ).collect():
            categories[feature].append(value)
        inline = {
            name: sorted(categories[name])
            for name in string_cols
            if len(categories[name]) <= max_inline
        }
        if len(inline) == len(string_cols):
            return cls(inline, {})

        lookup_values = _distinct_values(
            train, [name for name in string_cols if name not in inline]
        )
        codes = with_row_number(lookup_values, ["value"], ["feature"]).select(
            "feature", "value", (F.col("row_no") - 1).alias("code")
        )
        return cls(inline, dict(codes.groupBy("feature").count().collect()), codes)

    def transform(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Encode the string columns in `names` and fill missing values in all of `names` with 0."""
        encoded = {}
        for index, name in enumerate(names):
            if name in self.inline:
                categories = self.inline[name]
                position = F.array_position(
                    array_literal(categories, "string"), column(name)
                )
                encoded[name] = F.when(position == 0, len(categories)).otherwise(
                    position - 1
                )
            elif name in self.joined:
                code_col = f"_code_{index}"
                lookup = self.codes.where(F.col("feature") == name).select(
                    F.col("value").alias(name), F.col("code").alias(code_col)
                )
                df = null_safe_join(df, lookup, [name])
                code_or_default = F.coalesce(code_col, F.lit(self.joined[name]))
                encoded[name] = F.when(column(name).isNotNull(), code_or_default)
        numeric = df.withColumns(
            {name: code.cast("double") for name, code in encoded.items()}
        )
        return fill_nulls(
            numeric.drop(*(f"_code_{n}" for n in range(len(names)))), 0, names
        )


def _distinct_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return (
        df.unpivot([], [quoted(name) for name in names], "feature", "value")
        .dropna()
        .distinct()
    )


def ordinal_encode(
    train: DataFrame, *others: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, ...]:
    """Fit an encoder to the named columns of `train` and apply it to `train` and `others`."""
    encoder = OrdinalEncoder.fit(train, names)
    return tuple(encoder.transform(df, names) for df in (train, *others))


def feature_vector(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles."""
    return F.array(*map(quoted, features)).cast("array<double>")


def assemble_features(
    df: DataFrame, label: str, key: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the key, a `features` array of the other columns not in `exclude`, and the `label`."""
    require_columns(df, [label, key, *exclude])
    features = [name for name in df.columns if name not in (label, key, *exclude)]
    return df.select(
        quoted(key),
        feature_vector(features).alias("features"),
        null_if_nan(column(label).cast("double")).alias("label"),
    )


def shuffle_rows(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Add `row_no` in a pseudo-random order determined only by the unique key and the seed."""
    return with_row_number(
        df, [F.xxhash64(F.lit(seed).cast("bigint"), column(key)), key]
    )
