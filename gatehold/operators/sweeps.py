"""Point-in-time history lookups for one bucket of flights, run with NumPy inside a task.

Both tables have the ``key`` columns, ``due`` (the scheduled minute) and ``stretch`` (the start of a
time slice of ``span`` minutes). A ``history`` row is visible to flights with the same key and slice
from minute ``known`` until ``period`` minutes after ``due``. All timelines in a bucket are
concatenated so they can be sorted together.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def late_rates(
    flights: pa.Table, history: pa.Table, key: Sequence[str], period: int, span: int
) -> list[pa.Array]:
    """Return the flight count and late rate over each flight's lookback window."""
    departures, starts, ends = _compute_timeline_positions(
        flights, history, key, period, span
    )
    n_flights, n_late = (
        np.sort(starts[selector]).searchsorted(departures, "right")
        - np.sort(ends[selector]).searchsorted(departures, "right")
        for selector in (slice(None), history["label"].to_numpy() == 1)
    )
    return [
        pa.array(n_flights),
        pa.array(n_late / n_flights.clip(min=1), mask=n_flights == 0),
    ]


def previous_delays(
    flights: pa.Table, history: pa.Table, key: Sequence[str], period: int, span: int
) -> list[pa.Array]:
    """Return the delay of the latest-scheduled flight in each flight's lookback window."""
    departures, starts, ends = _compute_timeline_positions(
        flights, history, key, period, span
    )
    tiebreakers = [
        history[name].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
        for name in ("record_id", "received_at", "due")
    ]
    rank_order = np.lexsort([history["dep_delay"].to_numpy(), *tiebreakers, ends])
    start_order = np.argsort(starts[rank_order])
    n_started = starts[rank_order][start_order].searchsorted(departures, "right")
    latest_idx = np.append(-1, rank_order[np.maximum.accumulate(start_order)])[
        n_started
    ]
    # If the latest flight has expired from the window, all earlier flights have too.
    is_expired = np.append(ends, 0)[latest_idx] <= departures
    return [history["dep_delay"].take(pa.array(latest_idx, mask=is_expired))]


def _compute_timeline_positions(
    flights: pa.Table, history: pa.Table, key: Sequence[str], period: int, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map flight departures and history interval starts and ends onto the combined timeline."""
    timeline_ids = np.zeros(len(flights) + len(history), dtype=np.int64)
    for name in (*key, "stretch"):
        column = pa.chunked_array([*flights[name].chunks, *history[name].chunks])
        timeline_ids = _dictionary_encode(
            pa.array(
                timeline_ids * len(column) + _dictionary_encode(column.combine_chunks())
            )
        )
    flight_offsets, history_offsets = np.split(
        timeline_ids * (span + 1), [len(flights)]
    )
    known, due, slice_start = (
        history[name].to_numpy() for name in ("known", "due", "stretch")
    )
    ends = (due + period + 1 - slice_start).clip(0, span)
    starts = (known - slice_start).clip(0, ends)
    return (
        flight_offsets + flights["due"].to_numpy() % span,
        history_offsets + starts,
        history_offsets + ends,
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode("encode").indices.to_numpy().astype(np.int64)
