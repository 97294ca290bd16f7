"""Column profiling and data quality checks for the lake."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from orderflow.functions.columns import is_distinct_from
from orderflow.functions.times import utc_date
from orderflow.operators.messages import has_id, is_paid
from orderflow.schema import STATUSES, TEXT_COLUMNS
from orderflow.session import create_literal_df


def _to_stackable_value(index: int, field: StructField) -> Column:
    """Encode a value as a bigint or string in a struct, so mixed-type columns can be unpivoted."""
    value = col(field.name)
    number = lit(None)
    text = lit(None)
    if isinstance(field.dataType, TimestampType):
        number = unix_micros(value)
    elif isinstance(field.dataType, DateType):
        number = unix_date(value)
    elif isinstance(field.dataType, IntegralType):
        number = value
    else:
        text = value
    return struct(
        lit(index).alias("index"),
        number.cast("bigint").alias("number"),
        text.cast("string").alias("text"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile null count, exact cardinality, mode frequency and max string length in one scan."""
    fields = list(enumerate(df.schema))
    unpivoted = df.select(
        inline(array(*(_to_stackable_value(index, field) for index, field in fields)))
    )
    counts = unpivoted.groupBy("index", "number", "text").count()
    zero_counts = [{"index": index, "count": 0} for index, _ in fields]
    counts = counts.unionByName(
        create_literal_df(df.sparkSession, zero_counts, counts.schema)
    )

    is_null = isnull("number") & isnull("text")
    is_string = col("index").isin(
        [i for i, f in fields if isinstance(f.dataType, StringType)]
    )
    return counts.groupBy(get(lit(df.columns), "index").alias("column_name")).agg(
        F.sum(when(is_null, col("count"))).alias("null_rows"),
        count_if(~is_null).alias("distinct_values"),
        F.max(when(is_null, 0).otherwise(col("count"))).alias("top_value_rows"),
        F.max(when(is_string, length("text"))).alias("max_length"),
    )


def get_lake_quality_rules() -> dict[str, Column]:
    """Map each row-level quality rule to a predicate that is true when a row violates it."""
    has_missing_field = greatest(*map(isnull, (*TEXT_COLUMNS, "created_at")))
    return {
        "id_present": ~has_id(),
        "amount_positive": isnull("amount") | ~is_paid(),
        "fields_present": has_missing_field,
        "status_known": ~col("order_status").isin(*STATUSES),
        "date_matches": is_distinct_from("date", utc_date("created_at")),
    }


def build_quality_report(
    lake: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count violations per date partition and rule. 'id_unique' is checked across partitions."""
    rules = get_lake_quality_rules() if rules is None else rules
    partition_counts = lake.groupBy("date").agg(
        count("*").alias("row_count"),
        *(count_if(is_violation).alias(name) for name, is_violation in rules.items()),
    )
    # Pre-aggregate so each id's window has one row per date, regardless of its duplicate count.
    id_counts = (
        lake.where(has_id())
        .groupBy("order_id", "date")
        .agg(count("*").alias("id_unique"))
    )
    id_totals = id_counts.withColumn(
        "all", F.sum("id_unique").over(Window.partitionBy("order_id"))
    )
    duplicates = id_totals.where(col("all") > 1).select("date", "id_unique")

    rule_names = [*rules, "id_unique"]
    counts = (
        partition_counts.unionByName(duplicates, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ["row_count", *rule_names]
            )
        )
    )
    report = counts.unpivot(["date", "row_count"], rule_names, "rule", "violations")
    passed = (col("violations") == 0).alias("passed")
    return report.select("date", "rule", "row_count", "violations", passed)
