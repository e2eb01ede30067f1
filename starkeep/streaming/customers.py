"""Merge a stream of full customer extracts into the customer dimension in date order."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starkeep.operators.series import merge_series
from starkeep.plans import snapshots
from starkeep.plans.tables import CUSTOMER_EXTRACTS, CUSTOMERS, DW_CUSTOMER
from starkeep.plans.warehouse import set_watermark, watermark
from starkeep.sources.store import Draft, Store
from starkeep.streaming.feed import FileSource, run_stream

PENDING_EXTRACT = replace(CUSTOMER_EXTRACTS, name="waiting_extract")


def run_customer_extract_stream(
    extracts: FileSource,
    target: Store,
    arrive_whole: bool = False,
    whole_through: date = date.min,
    every: str | None = None,
) -> None:
    """Merge each extract dated after the watermark of `target`, then advance the watermark.

    Merging a partial extract would expire every customer missing from it. Set `arrive_whole` to
    merge immediately if extracts arrive atomically, as one file or a renamed directory. Otherwise
    the latest extract is buffered in `PENDING_EXTRACT` until a later one starts arriving, since
    extracts are sent oldest first. It is also merged at the end of the run if dated on or before
    `whole_through`, the last date the sender confirmed as complete before the run started.

    The watermark advances without loading any sales, so `target` should be a dedicated store,
    such as a working copy of the warehouse.
    """
    if arrive_whole and extracts.files_per_batch is not None:
        raise ValueError("a limit on the files of a batch could cut an extract in two")

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.create(PENDING_EXTRACT)
        received_df = draft.read(PENDING_EXTRACT).unionByName(batch_df)
        dates = _pending_extract_dates(draft, received_df)
        complete_dates = dates if arrive_whole else dates[:-1]
        if complete_dates:
            _merge_extracts(draft, received_df, complete_dates)
            draft.clear(PENDING_EXTRACT)
        if complete_dates != dates:
            latest_df = (received_df if complete_dates else batch_df).filter(
                col("extract_date") == lit(dates[-1])
            )
            draft.append(PENDING_EXTRACT, latest_df)

    run_stream(
        extracts.read(target.spark, CUSTOMER_EXTRACTS),
        target,
        "extracts",
        process_batch,
        every,
    )
    with target.update() as draft:
        if draft.paths(PENDING_EXTRACT):
            pending_df = draft.read(PENDING_EXTRACT)
            confirmed_dates = [
                d
                for d in _pending_extract_dates(draft, pending_df)
                if d <= whole_through
            ]
            if confirmed_dates:
                _merge_extracts(draft, pending_df, confirmed_dates)
                draft.clear(PENDING_EXTRACT)


def _pending_extract_dates(draft: Draft, extracts: DataFrame) -> list[date]:
    return snapshots.extract_dates(
        extracts.filter(col("extract_date") > lit(watermark(draft)))
    )


def _merge_extracts(draft: Draft, extracts: DataFrame, dates: Sequence[date]) -> None:
    """Apply the extracts for `dates` in order, writing the dimension only once."""
    series = snapshots.extract_series(extracts, dates)
    merged_df = merge_series(
        draft.read(DW_CUSTOMER), series, CUSTOMERS, watermark(draft)
    )
    draft.replace(DW_CUSTOMER, merged_df)
    set_watermark(draft, dates[-1])
