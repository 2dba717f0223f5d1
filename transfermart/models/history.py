"""Load and filter the three valuation input tables together."""

from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from transfermart.functions.clock import timestamp_literal
from transfermart.models.events import transfer_events
from transfermart.models.prices import prices_with_metadata
from transfermart.models.tables import (
    METADATA,
    PRICE_VIEW,
    PRICES,
    RAW_TRANSFERS,
    TRANSFER_VIEW,
)
from transfermart.models.valuation import (
    STRICT,
    VALUATION_INPUTS,
    Leniency,
    value_at_hour,
)
from transfermart.operators.days import DayRange
from transfermart.schemas import TRANSFER_COLUMNS
from transfermart.sources.tables import read_source
from transfermart.storage.scratch import Scratch
from transfermart.storage.warehouse import Warehouse

SOURCE_TABLES = (RAW_TRANSFERS, PRICES, METADATA)


@dataclass(frozen=True)
class History:
    """Raw transfers, price quotes and token metadata."""

    transfers: DataFrame
    prices: DataFrame
    metadata: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, file_format: str = "parquet"
    ) -> Self:
        """Read the history from a directory of source tables."""
        return cls(
            *(
                read_source(spark, data_dir, spec.name, file_format)
                for spec in SOURCE_TABLES
            )
        )

    @classmethod
    def stored(cls, warehouse: Warehouse) -> Self:
        """Read the history that the ingest jobs have loaded into `warehouse`."""
        return cls(*(warehouse.table(spec).scan() for spec in SOURCE_TABLES))

    def known_before(self, cutoff: datetime | None) -> Self:
        """Return a snapshot as of `cutoff` (exclusive). Rows without a commit time are kept."""
        if cutoff is None:
            return self
        is_visible = col("inserted_at").isNull() | (
            col("inserted_at") < timestamp_literal(cutoff)
        )
        return replace(
            self,
            transfers=self.transfers.filter(is_visible),
            prices=self.prices.filter(is_visible),
        )

    def committed_since(self, start: datetime) -> Self:
        """Filter to transfers and quotes committed at or after `start`."""
        is_new = col("inserted_at") >= timestamp_literal(start)
        return replace(
            self,
            transfers=self.transfers.filter(is_new),
            prices=self.prices.filter(is_new),
        )

    def after(self, start: datetime) -> Self:
        """Filter to transfers strictly after `start` and the quotes needed to value them."""
        days = DayRange(first=start.date())
        transfers = days.filter(self.transfers, "block_timestamp")
        return replace(
            self,
            transfers=transfers.filter(
                col("block_timestamp") > timestamp_literal(start)
            ),
            prices=days.filter(self.prices, "timestamp"),
        )

    def valued_events(
        self, *columns: str, leniency: Leniency = STRICT, scratch: Scratch | None = None
    ) -> DataFrame:
        """Return one row per event with its token, amounts, USD value and the given `columns`.

        Passing `scratch` trades extra scans for fewer shuffles and clusters the output by time.
        """
        events = transfer_events(
            self.transfers, *VALUATION_INPUTS, *columns, scratch=scratch
        )
        return value_at_hour(
            events, self.prices, self.metadata, leniency, scratch, self.transfers
        )

    def views(self) -> dict[str, DataFrame]:
        """Return the transfers as ``transfer_view`` and the quotes as ``price_view``."""
        return {
            TRANSFER_VIEW.name: self.transfers.select(*TRANSFER_COLUMNS),
            PRICE_VIEW.name: prices_with_metadata(self.prices, self.metadata),
        }

    def register_views(self) -> None:
        """Register the `views` as temporary views for Spark SQL."""
        for name, df in self.views().items():
            df.createOrReplaceTempView(name)


def read_valued_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read events with USD values from the tables in `data_dir`; see `History.valued_events`."""
    return History.read(spark, data_dir).valued_events(*columns)
