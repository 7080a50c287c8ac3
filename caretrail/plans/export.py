"""Export the standard reports as CSV to stable paths for downstream tools.

Each report is a directory, `<output>/<name>.csv`. Every part file has a header, and reading the files
in name order preserves the report's row order.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from caretrail.operators import reports
from caretrail.operators.mart import MART_TABLES
from caretrail.plans.build import build_mart, build_synthetic_mart
from caretrail.session import map_concurrently
from caretrail.sources.csv_files import write_csv
from caretrail.sources.files import Location
from caretrail.sources.schemas import Tables
from caretrail.store import Store

logger = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "patient_journey": lambda mart: mart["mart_patient_journey"],
    "readmission_by_service_line": lambda mart: reports.readmission_by_service_line(
        mart["mart_readmission_30d"]
    ),
    "high_utilizers": lambda mart: reports.high_utilizers(mart["mart_patient_journey"]),
}


def get_report_path(output_dir: str, name: str) -> str:
    return f"{str(output_dir).rstrip('/')}/{name}.csv"


def write_reports(
    spark: SparkSession,
    mart: Tables,
    output_dir: str,
    names: Collection[str] = tuple(REPORTS),
) -> dict[str, str]:
    """Write the named reports, overwriting previous versions, and return the directory of each.

    All reports are staged first, so a failed write leaves the published reports unchanged. They are then
    published file by file; if that brief step is interrupted, rerun the export.
    """
    staging_dir = Location(spark, str(output_dir)) / f"_draft-{uuid.uuid4().hex}"
    report_dfs = {name: REPORTS[name](mart) for name in names}
    try:
        map_concurrently(
            spark,
            lambda name: write_csv(report_dfs[name], (staging_dir / name).path),
            report_dfs,
        )
        for name, df in report_dfs.items():
            _publish_report(
                staging_dir / name,
                Location(spark, get_report_path(output_dir, name)),
                name,
                df.columns,
            )
    finally:
        staging_dir.remove()
    return {name: get_report_path(output_dir, name) for name in names}


def _publish_report(
    staging_dir: Location, report_dir: Location, name: str, columns: list[str]
) -> None:
    """Overwrite the report's part files with the staged files, and truncate leftover parts to just the header."""

    def get_part_file(index: int) -> Location:
        return report_dir / f"{name}-{index:06d}.csv"

    # Sort by length first, because Spark only pads part numbers to five digits.
    staged_files = sorted(
        (file for file in staging_dir.names() if file.endswith(".csv")),
        key=lambda file: (len(file), file),
    )
    for index, file in enumerate(staged_files):
        get_part_file(index).update_from(staging_dir / file)
    stale_index = len(staged_files)
    while get_part_file(stale_index).exists():
        get_part_file(stale_index).update(f"{','.join(columns)}\n".encode())
        stale_index += 1


def export_reports(
    mart: Store, output_dir: str, sources: Tables | None = None
) -> dict[str, str]:
    """Export all reports from a stored mart without rebuilding or revalidating it.

    If the mart does not exist, build it from `sources`, or from synthetic data if none are given. If the
    new mart fails the quality gate, raise `QualityGateError` and export nothing.
    """
    if not all(name in mart for name in MART_TABLES):
        if sources is None:
            logger.warning(
                "There is no mart at %s; building one of stand-in patients",
                mart.root.path,
            )
            build_synthetic_mart(mart).gate.enforce()
        else:
            build_mart(mart, sources).gate.enforce()
    return write_reports(mart.spark, mart, output_dir)
