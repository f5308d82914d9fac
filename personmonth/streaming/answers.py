"""Streaming queries over responses from the statistics APIs.

Each maintains two tables. One holds the latest record per key, including unusable records, so that
a late-arriving older response cannot restore a retracted value. The other holds the results. A
micro-batch inserts, updates or soft-deletes only the rows that its responses cover.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from personmonth.jobs.outputs import QUARANTINE
from personmonth.operators.columns import drop_nulls
from personmonth.operators.joins import filter_by_keys
from personmonth.operators.staging import run_concurrently, materialize
from personmonth.plans import klems, series
from personmonth.sources.answers import NEWEST_FIRST, get_failed_responses
from personmonth.sources.keyed_table import KeyedTable
from personmonth.sources.storage import Folder
from personmonth.sources.tables import write_table


@dataclass(frozen=True)
class ResponseStream(ABC):
    """Maintains one result per ``subject`` and year, based on the latest response for each key."""

    output: Folder

    source: ClassVar[str]
    name: ClassVar[str]
    key: ClassVar[tuple[str, ...]]
    subject: ClassVar[str]
    subject_of_delivery: ClassVar[str]
    delivery_schema: ClassVar[str]
    result_schema: ClassVar[str]

    @abstractmethod
    def deliveries(self, responses_df: DataFrame) -> DataFrame:
        """Parse each response into one record per key."""

    @abstractmethod
    def results(self, latest_df: DataFrame) -> DataFrame:
        """Compute the rows to publish from the latest records of a subset of subjects."""

    @cached_property
    def _published(self) -> KeyedTable:
        schema = f"{self.result_schema}, present boolean, batch_id bigint"
        return KeyedTable(
            self.output / self.name, schema, [self.subject, "year"], "batch_id DESC"
        )

    @cached_property
    def _newest(self) -> KeyedTable:
        schema = f"response_id bigint, fetched_at timestamp, problem string, {self.delivery_schema}"
        return KeyedTable(
            self.output / f"{self.name}_deliveries", schema, self.key, NEWEST_FIRST
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {self.name: stream_df.writeStream.foreachBatch(self._update)}

    def read(self) -> DataFrame:
        return self._published.read().filter("present").drop("present", "batch_id")

    def _with_subject(self, records_df: DataFrame) -> DataFrame:
        return records_df.withColumn(self.subject, F.expr(self.subject_of_delivery))

    def _update(self, responses_df: DataFrame, batch_id: int) -> None:
        records_df = materialize(self.deliveries(responses_df))
        quarantine_dir = (
            self.output / QUARANTINE / f"{self.name}_answers" / f"batch_id={batch_id}"
        )

        def publish() -> None:
            keyed_df = drop_nulls(records_df, self.key)
            result_key = self._published.keys
            self._newest.merge(keyed_df)
            affected_df = self._with_subject(keyed_df).select(*result_key)
            latest_df = filter_by_keys(
                self._with_subject(self._newest.read()), affected_df, self.subject
            )
            results_df = self.results(latest_df).selectExpr("*", "true AS present")
            updates_df = affected_df.distinct().join(results_df, result_key, "left")
            self._published.merge(
                updates_df.selectExpr("*", f"{batch_id}L AS batch_id")
            )

        run_concurrently(
            self.output.spark,
            publish,
            lambda: write_table(get_failed_responses(records_df), quarantine_dir),
        )


class KlemsRatioStream(ResponseStream):
    """Maintains overhead ratios by industry and year, with the ID of the source response."""

    source = "klems_responses"
    name = "klems_ratios"
    key = klems.KEY
    subject = subject_of_delivery = "naics"
    delivery_schema = "year int, naics string, " + ", ".join(
        f"{c} double" for c in klems.LABELS
    )
    result_schema = (
        "year int, naics string, response_id bigint, "
        "top_coe double, ii_coe double, gos_coe double, enepsi_coe double"
    )

    def deliveries(self, responses_df: DataFrame) -> DataFrame:
        return klems.deliveries(responses_df)

    def results(self, latest_df: DataFrame) -> DataFrame:
        return klems.compute_ratios(
            klems.build_accounts(latest_df, keep=["response_id"])
        )


class BenefitsMultiplierStream(ResponseStream):
    """Maintains benefits multipliers by worker group and year."""

    source = "series_responses"
    name = "benefits_multipliers"
    key = series.KEY
    subject = "worker_group"
    subject_of_delivery = series.WORKER_GROUP
    delivery_schema = "series_id string, year int, mean_value double"
    result_schema = "worker_group string, year int, salary_to_total_compensation double"

    def deliveries(self, responses_df: DataFrame) -> DataFrame:
        return series.deliveries(responses_df)

    def results(self, latest_df: DataFrame) -> DataFrame:
        return series.all_benefits_multipliers(latest_df.drop(self.subject))
