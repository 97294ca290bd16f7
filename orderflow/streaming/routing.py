"""Streaming jobs that route or enrich individual messages and append them to storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when
from pyspark.sql.types import StringType

from orderflow.functions.times import utc_date
from orderflow.operators.id_sets import covering_ranges
from orderflow.operators.joins import can_broadcast
from orderflow.operators.messages import (
    is_valid,
    parse_messages,
    get_rejection_reason,
    with_order_date,
)
from orderflow.operators.reconciliation import compare_with_source
from orderflow.schema import (
    MESSAGE_POSITION_COLUMNS,
    MESSAGE_SCHEMA,
    MONEY,
    ORDER_SCHEMA,
    select_message_fields,
    select_order_fields,
    build_schema,
)
from orderflow.sources.files import PathLike
from orderflow.sources.lake import Lake
from orderflow.sources.orders import OrderSource
from orderflow.streaming.runner import (
    MicroBatchJob,
    get_stable_batch_name,
    computed_once,
)


class QuarantiningConsumer(MicroBatchJob):
    """Writes valid messages to the lake and quarantines the rest with a rejection reason.

    The quarantine retains the raw payload and is partitioned by publish date.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(spark, path)
        lake_schema = build_schema(
            ORDER_SCHEMA, select_message_fields(*MESSAGE_POSITION_COLUMNS)
        )
        quarantine_schema = build_schema(
            MESSAGE_SCHEMA,
            select_order_fields("order_id", "amount"),
            reason=StringType(),
        )
        self.lake = Lake(spark, self.root / "lake", schema=lake_schema)
        self.quarantine = Lake(
            spark, self.root / "quarantine", schema=quarantine_schema
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = parse_messages(stream).withColumn("reason", get_rejection_reason())
        rejected_payload = when(col("reason").isNotNull(), col("payload"))
        return parsed.withColumn("payload", rejected_payload).drop("value", "is_object")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            accepted = with_order_date(batch.where(col("reason").isNull()))
            rejected = batch.where(col("reason").isNotNull())
            name = get_stable_batch_name(self.checkpoint, batch_id)
            self.lake.append(accepted, name)
            self.quarantine.append(
                rejected.withColumn("date", utc_date("published_at")), name
            )

    def result(self) -> DataFrame:
        """Read both outputs and return the sink each message was routed to."""
        lake_df = self.lake.read().withColumn("sink", lit("lake"))
        quarantine_df = self.quarantine.read().withColumn("sink", lit("quarantine"))
        combined_df = lake_df.unionByName(quarantine_df, allowMissingColumns=True)
        return combined_df.select(
            *MESSAGE_POSITION_COLUMNS, "sink", "reason", "order_id", "amount"
        )


class SourceChecker(MicroBatchJob):
    """Reconciles each valid message against the current source row for its order."""

    _FIELDS = select_order_fields("order_id", "amount", "order_status")

    def __init__(self, spark: SparkSession, path: PathLike, source: OrderSource):
        super().__init__(spark, path)
        self.source = source
        schema = build_schema(
            select_message_fields(*MESSAGE_POSITION_COLUMNS),
            self._FIELDS,
            source_amount=MONEY,
            source_status=StringType(),
            verdict=StringType(),
        )
        self.checked = Lake(spark, self.root / "checked", schema=schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid = parse_messages(stream, self._FIELDS).where(is_valid())
        date = utc_date("published_at").alias("date")
        return valid.select(*MESSAGE_POSITION_COLUMNS, *self._FIELDS.fieldNames(), date)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            reconciled = compare_with_source(
                batch, self._source_rows_for(batch.select("order_id"))
            )
            self.checked.append(
                reconciled, get_stable_batch_name(self.checkpoint, batch_id)
            )

    def result(self) -> DataFrame:
        return self.checked.read().drop("date")

    def _source_rows_for(self, order_ids: DataFrame) -> DataFrame:
        """Read source rows covering ``order_ids``, pruned as far as possible without a shuffle."""
        candidates = self.source.read_ids(covering_ranges(order_ids))
        if can_broadcast(order_ids):
            return candidates.join(broadcast(order_ids), "order_id", "left_semi")
        return candidates
