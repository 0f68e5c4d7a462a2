"""Job results: output rows and the reports stored alongside them."""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.session import run_concurrently
from starsift.sources.formats import build_reader, write_new

log = logging.getLogger("starsift")

Reports = Mapping[str, DataFrame]

# Called after a job's output is written but before it is published. Raise to abort publishing.
PrePublishCheck = Callable[[], None]


def noop_publish_check() -> None:
    """Allow any output to be published."""


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and its reports, keyed by name."""

    rows: DataFrame
    reports: Reports = field(default_factory=dict)


def save_reports(spark: SparkSession, location: str, reports: Reports) -> Reports:
    """Write each report in full as JSON Lines under ``<location>/reports`` and read it back."""
    started_at = datetime.now(timezone.utc)
    report_dir = (
        f"{location}/reports/{started_at:%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )

    def save_report(name: str) -> DataFrame:
        write_new(reports[name], f"{report_dir}/{name}", "json")
        return (
            build_reader(spark, "json")
            .schema(reports[name].schema)
            .load(f"{report_dir}/{name}")
        )

    saved = run_concurrently(spark, *(partial(save_report, name) for name in reports))
    log.info("Reports in %s: %s", report_dir, ", ".join(reports))
    return dict(zip(reports, saved))
