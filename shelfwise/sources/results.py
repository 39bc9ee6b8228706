"""Saved analysis results: one JSON dataset per section, in versioned result
sets that become visible only when complete.

A refresh writes every section into a new folder ``v000001``, ``v000002``,
... under the results root and then writes a ``_COMPLETE`` marker file.
Readers take the newest complete set, so a stopped refresh is never served; started
again on the same input, it completes its set. A later refresh writes a new one.
Dates are written as ISO ``yyyy-MM-dd``; NULL fields are kept as null."""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.versions import SOURCE, _fs, exists, list_versions, next_version_root, read_note, write_note, write_once

MARKER = "_COMPLETE"

# Fixed schemas of the saved sections, used when reading them back.
SECTION_SCHEMAS = {
    "kpis": ("total_revenue_inr decimal(24,2), inventory_value_inr decimal(24,2), low_stock_items bigint, "
             "dead_stock_items bigint, total_products bigint, total_sales_records bigint, "
             "this_month_revenue decimal(24,2), mom_growth_pct double, "
             "top_sellers array<struct<product_id:bigint,name:string,revenue_inr:decimal(24,2)>>"),
    "abc_analysis": ("product_id bigint, name string, category_id bigint, total_revenue_inr decimal(24,2), "
                     "revenue_pct double, cumulative_pct double, abc_class string"),
    "stock_classification": ("product_id bigint, avg_monthly_units double, last_sale_date date, "
                             "stock_classification string"),
    "days_of_supply": ("id bigint, name string, quantity_in_stock int, reorder_level int, "
                       "avg_daily_demand double, days_of_supply double, dos_status string"),
    "daily_trend": "sale_date date, revenue_inr decimal(24,2), units bigint",
    "weekly_trend": "week_start date, week_label string, revenue_inr decimal(24,2), units bigint",
    "monthly_trend": "month string, revenue_inr decimal(24,2), units bigint, mom_growth_pct double",
    "restock_recommendations": ("product_id bigint, product_name string, current_stock int, "
                                "days_of_supply double, abc_class string, dos_status string, "
                                "stock_class string, forecast_30d_qty bigint, restock_qty bigint, "
                                "priority string, reason string"),
    "forecasts": ("rank int, product_id bigint, model string, mae double, confidence_pct double, "
                  "horizon_days int, total_forecast_qty bigint, forecasts array<struct<forecast_date:date,"
                  "predicted:double,lower_bound:double,upper_bound:double>>, error string"),
    "category_revenue": "category_id bigint, revenue_inr decimal(24,2)",
}

JSON_OPTIONS = {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"}


class MissingResults(LookupError):
    """No complete saved result set holds the requested section."""


def input_state(spark: SparkSession, *frames: DataFrame) -> str:
    """A digest of the files that some tables are read from: names, sizes and times of change."""
    files = []
    for path in sorted({p.rsplit("/", 1)[0] for df in frames for p in df.inputFiles()}):
        fs, p = _fs(spark, path)
        files += sorted((str(f.getPath()), f.getLen(), f.getModificationTime()) for f in fs.listStatus(p))
    return hashlib.sha256(json.dumps(files).encode()).hexdigest()


def write_results(spark: SparkSession, sections: dict[str, DataFrame], root: str, parallel: int = 10, run: str = "") -> str:
    """Write every section as JSON into a result set under ``root`` and mark
    the set complete; return its folder.

    ``run`` names the input. If the newest set is of the same run and was not
    finished, its missing sections are added to it; else a new set begins.
    Sections are independent jobs, so up to ``parallel`` of them are
    submitted at once and share the cluster; the marker is written only
    after every section has been written."""
    versions = list_versions(spark, root)
    target = f"{root.rstrip('/')}/v{versions[-1]:06d}" if versions else ""
    if not versions or exists(spark, f"{target}/{MARKER}") or read_note(spark, f"{target}/{SOURCE}") != run:
        target = next_version_root(spark, root)
        write_note(spark, f"{target}/{SOURCE}", run)

    def write(item):
        name, df = item
        write_once(spark, f"{target}/{name}", lambda path: df.write.options(**JSON_OPTIONS).json(path))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for _ in pool.map(write, sections.items()):
            pass
    fs, p = _fs(spark, f"{target}/{MARKER}")
    fs.create(p, False).close()
    return target


def latest_complete(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete result set under ``root``, if any."""
    for version in reversed(list_versions(spark, root)):
        folder = f"{root.rstrip('/')}/v{version:06d}"
        fs, p = _fs(spark, f"{folder}/{MARKER}")
        if fs.exists(p):
            return folder
    return None


def read_results(spark: SparkSession, root: str, section: str) -> DataFrame:
    """Read ``section`` of the newest complete result set with its fixed schema.

    Raises :class:`MissingResults` when no complete set exists."""
    if section not in SECTION_SCHEMAS:
        raise KeyError(f"unknown result section {section!r}")
    folder = latest_complete(spark, root)
    if folder is None:
        raise MissingResults(f"no saved analysis results under {root}")
    return spark.read.schema(SECTION_SCHEMAS[section]).options(**JSON_OPTIONS).json(f"{folder}/{section}")


def section_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(section, rows) of every section saved in one result set folder."""
    parts = [spark.read.schema(ddl).json(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("section"), F.col("rows").cast("bigint"))
             for name, ddl in SECTION_SCHEMAS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
