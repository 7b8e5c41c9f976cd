"""Job reporting: summaries, rejected requests, truncated articles and removed boilerplate."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom.operators.boilerplate import strip_boilerplate
from tickerloom.schemas import TableConstraints, TableSpec, partition_by_utc_month
from tickerloom.scratch import materialize
from tickerloom.sources.store import Store

log = logging.getLogger(__name__)

CUT_ARTICLES = TableSpec(
    "cut_articles",
    {"article_id": "string", "chunks_cut": "bigint", "chars_cut": "bigint"},
    TableConstraints(key=("article_id",)),
)
SITE_BOILERPLATE = TableSpec(
    "site_boilerplate",
    {"site": "string", "block": "string", "urls": "bigint", "site_urls": "bigint"},
    TableConstraints(key=("site", "block")),
)


def summary(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small summary DataFrame that can be collected without running Spark tasks."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def rejections_spec(job_name: str) -> TableSpec:
    """Return the table spec for a job's rejected requests."""
    return TableSpec(
        f"{job_name}_rejections",
        {"request_id": "bigint", "requested_at": "timestamp", "reason": "string"},
        TableConstraints(key=("request_id",)),
        partitioning=partition_by_utc_month("requested_at"),
    )


def log_reason_counts(label: str, rows: DataFrame, location: str) -> int:
    """Log a warning with the row count per `reason`, if there are any rows. Returns the total."""
    counts = sorted(rows.groupBy("reason").count().collect())
    if counts:
        breakdown = ", ".join(f"{count} {reason}" for reason, count in counts)
        log.warning("%s: %s; see %s", label, breakdown, location)
    return sum(count for _, count in counts)


def report_rejections(store: Store, job_name: str, rejected: DataFrame) -> None:
    """Log rejected requests and append them to the job's rejections table, skipping duplicates."""
    table = store.table(rejections_spec(job_name))
    new_rows = rejected.select(*table.spec.columns).distinct()
    if table.exists():
        new_rows = new_rows.join(
            table.read_around(new_rows.select("requested_at")),
            "request_id",
            "left_anti",
        )
    new_rows = materialize(new_rows)
    if log_reason_counts(f"requests rejected by {job_name}", new_rows, table.location):
        table.append(new_rows)


def log_cut_articles(truncated: DataFrame) -> None:
    """Log a warning with the `cut_articles` totals if any articles were truncated."""
    totals = truncated.selectExpr(
        "count(*)", "sum(chunks_cut)", "sum(chars_cut)"
    ).first()
    if totals[0]:
        log.warning(
            "the chunk budget cuts %d articles by %d chunks and %d code points", *totals
        )


def bodies_without_boilerplate(store: Store, pages: DataFrame) -> DataFrame:
    """Return page bodies without boilerplate; overwrite `site_boilerplate` with removed blocks."""
    stripped = strip_boilerplate(pages)
    table = store.table(SITE_BOILERPLATE)
    block_count = table.overwrite(stripped.boilerplate).count()
    log.info(
        "%d blocks are repeated by their sites; see %s", block_count, table.location
    )
    return stripped.bodies
