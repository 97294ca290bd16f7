"""Column expressions and joins shared across operators. None of them use Python UDFs."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    translate,
    xxhash64,
)

from orderflow.operators.joins import join_lookup


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return the document text, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_hash(seed: int = 0) -> Column:
    """Return a 64-bit hash of id and text. Including the text distinguishes rows with a null id."""
    return xxhash64(lit(seed), doc_id(), col("text").cast("string"))


def lower_ascii(text: Column) -> Column:
    """Lowercase only ASCII letters, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    The optimiser may otherwise inline it into an array function and re-evaluate it per element.
    """
    return transform(array(value), lambda x: body(x))[0]


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def semi_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in the single-column ``keys_df``."""
    return _filter_by_keys(df, key, keys_df, "left_semi")


def anti_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is null or not in the single-column ``keys_df``."""
    return _filter_by_keys(df, key, keys_df, "left_anti")


def _filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    name = unused_column_name(df, "key")
    return join_lookup(df.withColumn(name, key), keys_df.toDF(name), [name], how).drop(
        name
    )


def with_lookup_struct(
    df: DataFrame, name: str, key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left-join ``key`` to the first column of ``lookup_df``, adding the match as struct ``name``.

    Unmatched rows get null. The lookup is broadcast if small enough; otherwise hot keys are salted.
    """
    key_name = unused_column_name(df, f"{name}_key")
    entries_df = lookup_df.select(lookup_df[0].alias(key_name), struct("*").alias(name))
    keyed_df = df.withColumn(key_name, key).drop(name)
    return join_lookup(keyed_df, entries_df, [key_name], "left").drop(key_name)
