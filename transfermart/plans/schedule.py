"""Orchestrate a scheduled run of both ingestion stages and enrichment, with a run log and alerts.

A stage that fails or writes nothing does not block the next. Each stage reads whatever is still
unprocessed, so the following run catches up automatically.
"""

import logging
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from transfermart.models.history import History
from transfermart.models.tables import ENRICHED, PRICES, RAW_TRANSFERS
from transfermart.models.valuation import Leniency
from transfermart.plans.enrichment import (
    enrich,
    select_incremental_input,
    require_transfer_key,
)
from transfermart.plans.ingest import LoadResult, ingest_messages, ingest_prices
from transfermart.plans.monitoring import Alert
from transfermart.storage.table import Table
from transfermart.storage.versions import TableSpec
from transfermart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_LOG = TableSpec(
    "run_log",
    """
    run_number int COMMENT 'Counts the runs from 1',
    stage string COMMENT 'prices, transfers or enrich',
    status string COMMENT 'ok, silent if nothing was written, or failed',
    rows_taken bigint COMMENT 'Rows read, rejects and repeats included; null on failure',
    rows_written bigint COMMENT 'Rows appended, inserted or replaced; null on failure',
    table_rows bigint COMMENT 'Rows of the target afterwards',
    alert string COMMENT 'The cause, unless the status is ok'
    """,
    key=("run_number", "stage"),
)

# Transforms a run's input transfers into enriched rows. The output is written as is, so it should
# already be clustered by time, like the output of `enrich`.
Model = Callable[[History, Leniency], DataFrame]


class _StageResult(NamedTuple):
    status: str
    rows_taken: int | None
    rows_written: int | None
    alert: str | None


def scheduled_run(
    warehouse: Warehouse,
    responses: DataFrame,
    messages: DataFrame,
    until: datetime | None = None,
    model: Model = enrich,
) -> None:
    """Ingest both feeds up to `until` (exclusive), then enrich; log each stage in ``run_log``.

    Raises an `Alert` after the last stage if any stage failed or wrote no rows.
    """
    stages = {
        "prices": (
            PRICES,
            lambda: _count_loaded_rows(ingest_prices(warehouse, responses, until)),
        ),
        "transfers": (
            RAW_TRANSFERS,
            lambda: _count_loaded_rows(ingest_messages(warehouse, messages, until)),
        ),
        "enrich": (ENRICHED, lambda: _enrich(warehouse, model)),
    }
    log, alerts = warehouse.table(RUN_LOG), []
    run_number = (log.read().agg(F.max("run_number")).first()[0] or 0) + 1
    for stage, (target, stage_fn) in stages.items():
        result = _run_stage(stage, stage_fn)
        table_rows = warehouse.table(target).read().count()
        _append_run_log(
            log,
            run_number=run_number,
            stage=stage,
            table_rows=table_rows,
            **result._asdict(),
        )
        if result.alert:
            alerts.append(f"{stage}: {result.alert}")
    if alerts:
        raise Alert(f"run {run_number}: {'; '.join(alerts)}")


def _run_stage(stage: str, stage_fn: Callable[[], tuple[int, int]]) -> _StageResult:
    try:
        rows_read, rows_written = stage_fn()
    except Exception as error:
        logger.exception("the stage %s failed", stage)
        return _StageResult(
            "failed", None, None, f"{type(error).__name__}: {error}".splitlines()[0]
        )
    if not rows_written:
        return _StageResult(
            "silent", rows_read, 0, f"nothing was written; {rows_read} rows were taken"
        )
    return _StageResult("ok", rows_read, rows_written, None)


def _count_loaded_rows(result: LoadResult) -> tuple[int, int]:
    accepted_count = result.accepted.count()
    return accepted_count + result.rejected.count(), accepted_count


def _enrich(warehouse: Warehouse, model: Model) -> tuple[int, int]:
    table = warehouse.table(ENRICHED)
    incremental_input = select_incremental_input(table, History.stored(warehouse))
    enriched = model(incremental_input, Leniency.of(table))
    written = table.upsert(enriched, audit=require_transfer_key, clustered=True)
    return incremental_input.transfers.count(), written.count()


def _append_run_log(log: Table, **values) -> None:
    schema = StructType.fromDDL(log.spec.columns)
    columns = (
        lit(values[field.name]).cast(field.dataType).alias(field.name)
        for field in schema
    )
    log.append(log.spark.range(1, numPartitions=1).select(*columns))
