"""Stateful streams of parcel readings. Per-parcel state is the `raw` series, one value per period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldtrace.jobs.training import load_model, score_signatures
from fieldtrace.operators.phenology import with_season_to_date_stats
from fieldtrace.operators.signatures import pivot_series, with_gap_filled_series
from fieldtrace.settings import Settings
from fieldtrace.sources.store import StoredTable, Workspace
from fieldtrace.sources.wide import Signatures
from fieldtrace.streaming.sink import start_stream, make_upsert_handler

PARCEL_STATES = "parcel_states"
CURRENT_PREDICTIONS = "current_predictions"


def states_table(workspace: Workspace) -> StoredTable:
    return workspace.table(PARCEL_STATES, keys=["id_parcel"])


def predictions_table(workspace: Workspace) -> StoredTable:
    return workspace.table(CURRENT_PREDICTIONS, keys=["id_parcel"])


def start_parcel_states_stream(
    workspace: Workspace,
    readings: DataFrame,
    settings: Settings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each parcel's latest value, peak and longest cloud gap as readings arrive."""
    states = _build_season_to_date_series(readings, settings).drop("raw")
    handler = make_upsert_handler(states_table(workspace))
    return start_stream(workspace, PARCEL_STATES, states, handler, trigger_interval)


def start_crop_predictions_stream(
    workspace: Workspace,
    readings: DataFrame,
    settings: Settings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Rescore a parcel with the workspace's saved model whenever it has a new reading."""
    gap_filled = with_gap_filled_series(
        _build_season_to_date_series(readings, settings)
    )
    signatures = Signatures(gap_filled, settings.season.period_starts)
    predictions = score_signatures(load_model(workspace), signatures, settings).select(
        "id_parcel", "n_observed", "last_period", "predicted"
    )
    handler = make_upsert_handler(predictions_table(workspace))
    return start_stream(
        workspace, CURRENT_PREDICTIONS, predictions, handler, trigger_interval
    )


def _build_season_to_date_series(readings: DataFrame, settings: Settings) -> DataFrame:
    season = settings.season
    return with_season_to_date_stats(
        pivot_series(readings, season), season.period_starts
    )
