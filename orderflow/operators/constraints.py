"""Validate a batch of insert statements against the source table's constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    when,
)

from orderflow.operators.joins import join_lookup
from orderflow.operators.messages import has_id
from orderflow.operators.ordered import OrderedGroups, row_number
from orderflow.schema import MONEY, ORDER_COLUMNS, REQUIRED_COLUMNS, MAX_TEXT_LENGTHS
from orderflow.session import create_literal_df
from orderflow.sources.scratch import materialize


def _row_rules() -> dict[str, Column]:
    """Return the violation predicate for each row-level constraint."""
    amount = col("amount")
    return {
        **{f"{name}_null": isnull(name) for name in REQUIRED_COLUMNS},
        **{
            f"{name}_length": length(name) > limit
            for name, limit in MAX_TEXT_LENGTHS.items()
        },
        "amount_range": amount.isNotNull() & amount.try_cast(MONEY).isNull(),
    }


def _key_rules() -> dict[str, Column]:
    """Return the primary key violation predicates, evaluated in ``_find_key_violations``."""
    return {"order_id_repeated": col("uses") > 1, "order_id_exists": col("is_taken")}


def _explode_violations(rules: dict[str, Column]) -> Column:
    violated_rules = array_compact(
        array(*(when(predicate, name) for name, predicate in rules.items()))
    )
    return explode(violated_rules).alias("rule")


def _find_key_violations(explicit_ids: DataFrame, table: DataFrame) -> DataFrame:
    id_counts = explicit_ids.groupBy("order_id").agg(count("*").alias("uses"))
    # Semi join first so that a small batch is broadcast and the table is not shuffled.
    existing_ids = table.join(id_counts, "order_id", "left_semi").select(
        "order_id", lit(True).alias("is_taken")
    )
    return id_counts.join(existing_ids, "order_id", "left").select(
        "order_id", _explode_violations(_key_rules())
    )


def find_constraint_violations(inserts: DataFrame, table: DataFrame) -> DataFrame:
    """Return one row per statement and violated rule, with the number of violating rows."""
    explicit_ids = inserts.where(has_id()).select("statement_id", "order_id")
    key_violations = join_lookup(
        explicit_ids,
        materialize(_find_key_violations(explicit_ids, table)),
        ["order_id"],
    )
    row_violations = inserts.select("statement_id", _explode_violations(_row_rules()))
    violations = row_violations.unionByName(key_violations.drop("order_id"))
    return violations.groupBy("statement_id", "rule").agg(
        count("*").alias("violations")
    )


def constraint_report(inserts: DataFrame, table: DataFrame) -> DataFrame:
    """Count violating rows and statements per rule, including rules with no violations."""
    zero_counts = [
        {"rule": rule, "violations": 0} for rule in (*_row_rules(), *_key_rules())
    ]
    violations = find_constraint_violations(inserts, table)
    all_rules = violations.unionByName(
        create_literal_df(inserts.sparkSession, zero_counts, violations.schema)
    )
    return all_rules.groupBy("rule").agg(
        F.sum("violations").alias("violations"),
        count("statement_id").alias("statements"),
    )


def accepted_orders(
    inserts: DataFrame, rejections: DataFrame, last_id: int
) -> DataFrame:
    """Return the rows of statements not in ``rejections``, as the table would store them.

    Missing ids are assigned consecutively after ``last_id``, in load order. A missing
    ``created_at`` defaults to the statement's submission time.
    """
    statement_results = inserts.select("statement_id", "submitted_at").unionByName(
        rejections.select("statement_id", "rule"), allowMissingColumns=True
    )
    valid_statements = (
        statement_results.groupBy("statement_id")
        .agg(F.min("submitted_at").alias("default_time"), count("rule").alias("broken"))
        .where(col("broken") == 0)
    )
    accepted = join_lookup(
        inserts, materialize(valid_statements), ["statement_id"]
    ).withColumns(
        {
            "amount": col("amount").try_cast(MONEY),
            "created_at": coalesce("created_at", "default_time"),
        }
    )
    orders = materialize(accepted.select("line_id", *ORDER_COLUMNS))
    without_ids = OrderedGroups.of(orders.where(~has_id()), [], ["line_id"])
    numbered = without_ids.scan(serial=row_number()).rows()
    with_generated_ids = numbered.withColumn("order_id", col("serial") + last_id)
    return (
        orders.where(has_id())
        .select(*ORDER_COLUMNS)
        .union(with_generated_ids.select(*ORDER_COLUMNS))
    )
