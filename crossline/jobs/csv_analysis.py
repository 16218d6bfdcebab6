"""Compute signals from raw CSV bar files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from crossline import schemas
from crossline.functions.crossing import Average
from crossline.operators.bars import deduplicate_by_datetime
from crossline.operators.series import Series
from crossline.operators.signals import label
from crossline.operators.skew import find_hot_keys
from crossline.schemas import BAR_KEY, SIGNAL_COLUMNS
from crossline.settings import PERIOD, require_positive, require_text
from crossline.sources.csv_bars import get_invalid_lines, get_valid_lines, parse_lines
from crossline.sources.snapshots import read_csv, snapshot_timestamp_string
from crossline.sources.tables import write_and_count
from crossline.sources.workspace import cached, stage

log = logging.getLogger(__name__)

SNAPSHOT = "signals.csv"
QUARANTINE = "quarantine"

_LINE_ORDER = ("datetime", "file_id", "line_no")


def run_csv_analysis(files: DataFrame, output: str, period: int = PERIOD) -> DataFrame:
    """Label the bars in ``files``, write them sorted by ticker and timestamp, and return the written rows.

    Duplicate bars resolve to the last line of the latest file. Invalid lines are quarantined with
    their file, line number and rejection reason. A rerun overwrites both outputs.
    """
    require_text(output=output)
    require_positive(period=period)
    with cached(parse_lines(files)) as lines:
        quarantined_count = write_and_count(
            get_invalid_lines(lines), f"{output}/{QUARANTINE}", mode="overwrite"
        )
        snapshot_timestamp_string(
            compute_sorted_signals(lines, period), f"{output}/{SNAPSHOT}"
        )
    log.info(
        "saved %s/%s and quarantined %d lines", output, SNAPSHOT, quarantined_count
    )
    return read_csv(files.sparkSession, f"{output}/{SNAPSHOT}", schemas.SIGNALS)


def compute_sorted_signals(lines: DataFrame, period: int = PERIOD) -> DataFrame:
    """Compute signals from the last valid line per ticker and timestamp, globally sorted by that key.

    Deduplication, window functions and sorting share a single range partitioning by ticker. Skewed
    tickers are instead labelled in chunks, and the result is sorted in a second shuffle.
    """
    bars = get_valid_lines(lines)
    hot_keys = find_hot_keys(lines, ["ticker"])
    series = Series.split(
        bars if hot_keys else bars.repartitionByRange("ticker"),
        ["ticker"],
        _LINE_ORDER,
        hot_keys,
    )
    labelled = label(
        deduplicate_by_datetime(series), Average(period), mark_last=True
    ).frame.select(*SIGNAL_COLUMNS)
    if not hot_keys:
        return labelled.sortWithinPartitions(*BAR_KEY)
    # Stage first: a global sort samples its input, which would evaluate the window functions twice.
    return stage(labelled, "signals").orderBy(*BAR_KEY)
