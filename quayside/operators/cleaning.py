"""Row cleaning: required columns, legacy keys, exact repeats, null tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside.functions.text import NULL_TOKENS, nullify_tokens

# Container keys below this value use the legacy numbering.
LEGACY_KEY_LIMIT = 10_000_000


def drop_missing(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows with a NULL in any required column."""
    return df.dropna(how="any", subset=required) if required else df


def drop_legacy_keys(df: DataFrame, min_key: int | None, key: str = "ITEM_KEY") -> DataFrame:
    """Drop rows whose key is below ``min_key``; NULL keys stay. ``None``
    keeps every row."""
    if min_key is None:
        return df
    return df.filter(F.col(key).isNull() | (F.col(key) >= F.lit(min_key)))


def nullify_text_tokens(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Map missing-value tokens to NULL in every text column."""
    return df.select(
        *[
            nullify_tokens(df[f.name], tokens).alias(f.name)
            if isinstance(f.dataType, StringType)
            else df[f.name]
            for f in df.schema.fields
        ]
    )
