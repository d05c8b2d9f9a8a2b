"""Access to the input tables in a directory and the layers derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadair.models.features import prepare_examples
from roadair.operators import cleansing
from roadair.operators.gold import air_hourly, build_gold_from_records
from roadair.plans.rebuild import store_gold
from roadair.session import new_work_dir
from roadair.sources.inputs import (
    input_path,
    read_balanced_input,
    read_input,
    stream_input,
)
from roadair.sources.landing import read_archive
from roadair.sources.store import gold_table


@dataclass(frozen=True)
class Dataset:
    """Read input tables by name (`dataset["areas"]`) and derive layers with the default rules."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    def to_clean(self, name: str) -> DataFrame:
        """Read a feed into partitions small enough to sort during cleaning."""
        return read_balanced_input(self.spark, self.folder, name)

    def feeds_to_clean(self) -> tuple[DataFrame, DataFrame]:
        return self.to_clean("air_records"), self.to_clean("traffic_records")

    def stream(self, name: str) -> DataFrame:
        return stream_input(self.spark, self.folder, name)

    def landed_files(self) -> DataFrame:
        return read_archive(self.spark, input_path(self.folder, "landing_files"))

    def valid_air(self) -> DataFrame:
        return cleansing.valid_air(self["air_records"])

    def valid_traffic(self) -> DataFrame:
        return cleansing.valid_traffic(self["traffic_records"])

    def air_silver(self) -> DataFrame:
        return cleansing.clean_air(self.to_clean("air_records"))

    def air_values(self) -> DataFrame:
        return cleansing.clean_air_values(self.to_clean("air_records"))

    def traffic_speeds(self) -> DataFrame:
        return cleansing.clean_traffic_speeds(self.to_clean("traffic_records"))

    def air_hourly(self) -> DataFrame:
        return air_hourly(self.air_values())

    def gold(
        self, rules: cleansing.CleaningRules = cleansing.DEFAULT_RULES
    ) -> DataFrame:
        return build_gold_from_records(*self.feeds_to_clean(), rules)

    def examples(self, *extra_columns: str) -> DataFrame:
        return prepare_examples(self.gold(), *extra_columns)

    def store_gold(self) -> str:
        """Write the gold table under a new work directory and return that directory."""
        output_dir = new_work_dir(self.spark, "gold")
        store_gold(self.gold(), gold_table(self.spark, output_dir))
        return output_dir
