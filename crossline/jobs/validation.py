"""Validate input and quarantine invalid records before analysis."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline import schemas
from crossline.analytics.archive_quality import find_suspect_bars, find_invalid_bars
from crossline.analytics.run_quality import find_rejected_payloads
from crossline.operators.bars import filter_usable_bars
from crossline.sources.table_set import Table, TableSet

log = logging.getLogger(__name__)

VALID_BARS = Table("kept", schemas.BARS)
INVALID_BARS = Table("dropped", f"{schemas.BARS}, reasons ARRAY<STRING>")
SUSPECT_BARS = Table("doubtful", INVALID_BARS.schema)
REJECTED_PAYLOADS = Table(
    "rejected", f"{schemas.QUOTE_PAYLOADS_SCHEMA}, reason STRING, superseded BOOLEAN"
)


def validate_bars(bars: DataFrame, output: str) -> DataFrame:
    """Split ``bars`` into valid and invalid tables, and return one row per flagged bar and reason.

    Suspect bars are kept and also reported. Nothing is committed unless the valid and invalid row
    counts add up to the input count.
    """
    with TableSet(bars.sparkSession, output).update() as draft:
        draft.replace(VALID_BARS, filter_usable_bars(bars))
        invalid_bars = draft.replace(INVALID_BARS, find_invalid_bars(bars))
        suspect_bars = draft.replace(SUSPECT_BARS, find_suspect_bars(bars))
        input_count = bars.count()
        if (
            draft.written[VALID_BARS.name] + draft.written[INVALID_BARS.name]
            != input_count
        ):
            raise RuntimeError(f"read {input_count} bars but wrote {draft.written}")
    log.info("validated %d bars: %s", input_count, draft.written)
    flagged_bars = invalid_bars.withColumn("dropped", F.lit(True)).unionByName(
        suspect_bars.withColumn("dropped", F.lit(False))
    )
    return flagged_bars.select(
        "bar_id", F.explode("reasons").alias("reason"), "ticker", "datetime", "dropped"
    )


def quarantine_payloads(payloads: DataFrame, output: str) -> DataFrame:
    """Overwrite and return the table of rejected payloads, including their bodies."""
    with TableSet(payloads.sparkSession, output).update() as draft:
        rejected_payloads = draft.replace(
            REJECTED_PAYLOADS, find_rejected_payloads(payloads)
        )
    log.info("rows written to %s: %s", output, draft.written)
    return rejected_payloads
