"""Publish dashboard result sets, one folder each, replaced as a whole and restartably.

A dataset's folder holds numbered versions, and the newest complete one is the dataset (see
:func:`read_published`). A new version appears by one rename, after all of it was written, so
readers find the old result whole until they find the new one whole. Every version records
the run that wrote it. A run that stopped midway is finished by running it again under the
same name: it keeps the datasets it completed. A run with another name replaces them all.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from marketlens.operators.merge import committed_versions, version_path

from marketlens.plans import customers, fulfilment, geography, payments, products, rfm, sales, summary
from marketlens.schema import Tables
from marketlens.sources.storage import mark, move_into_place, path_exists, remove_own

# The dashboard's result sets, in display order.
DASHBOARD_DATASETS: dict[str, Callable[[Tables], DataFrame]] = {
    "top_categories": products.top_categories,
    "top_zip_prefixes": geography.top_zip_prefixes,
    "payment_method_counts": payments.payment_method_counts,
    "customer_growth": customers.customer_growth,
    "hourly_sales": sales.hourly_sales,
    "kpi_summary": summary.kpi_summary,
    "payment_month_rows": sales.payment_month_rows,
    "state_customers": geography.state_customers,
    "rfm_segment_spend": rfm.rfm_segment_spend,
    "delivery_success_rate": fulfilment.delivery_success_rate,
    "monthly_delivery_success": fulfilment.monthly_delivery_success,
    "region_delivery_hours": geography.region_delivery_hours,
    "delivery_hours_vs_value": fulfilment.delivery_hours_vs_value,
    "weekday_hour_sales": sales.weekday_hour_sales,
}


def publish_dataset(spark: SparkSession, build: Callable[[], DataFrame], folder: str, run: str) -> str | None:
    """Write ``build()`` as the newest version in ``folder`` unless this run already did.

    Returns the version's path if it was written now. ``build`` is only called when there is
    something to write, so kept datasets cost nothing.
    """
    label = f"_RUN-{run}"
    newest = max(committed_versions(spark, folder), default=0)
    if newest and path_exists(spark, f"{version_path(folder, newest)}/{label}"):
        return None
    staged, final = f"{folder}/_staging-{uuid.uuid4().hex[:12]}", version_path(folder, newest + 1)
    build().write.mode("errorifexists").parquet(staged)
    mark(spark, staged, label)
    if not move_into_place(spark, staged, final):
        remove_own(spark, staged)
        raise RuntimeError(f"another run published {final} at the same time")
    return final


def read_published(spark: SparkSession, target: str, dataset: str) -> DataFrame:
    """The newest complete version of a dataset published under ``target``."""
    folder = f"{target.rstrip('/')}/{dataset}"
    versions = committed_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"{folder} holds no published dataset")
    return spark.read.parquet(version_path(folder, versions[-1]))


def publish_dashboard_datasets(
    spark: SparkSession,
    t: Tables,
    target: str,
    run: str,
    datasets: dict[str, Callable[[Tables], DataFrame]] | None = None,
    made: list[str] | None = None,
) -> DataFrame:
    """Materialise each dashboard result set under ``target/<name>``; returns rows per dataset.

    ``run`` names this refresh, for example by its date. Repeat the name to finish a refresh
    that stopped, and take a new one to replace what is there. It becomes part of a file name.
    The paths written now are added to ``made``.
    """
    chosen = DASHBOARD_DATASETS if datasets is None else datasets
    counts = []
    for name, build in chosen.items():
        path = publish_dataset(spark, lambda build=build: build(t), f"{target.rstrip('/')}/{name}", run)
        if path and made is not None:
            made.append(path)
        counts.append((name, read_published(spark, target, name).count()))
    schema = StructType([StructField("dataset", StringType(), False), StructField("rows_written", LongType(), False)])
    return spark.createDataFrame(counts, schema)


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables of the same columns hold the same rows equally often, in any order."""
    sides = one.withColumn("_side", F.lit(1)).unionByName(other.withColumn("_side", F.lit(-1)))
    return sides.groupBy(*one.columns).agg(F.sum("_side").alias("_more")).where("_more <> 0").isEmpty()


def refresh_dashboard_datasets(
    spark: SparkSession,
    t: Tables,
    target: str,
    run: str,
    datasets: dict[str, Callable[[Tables], DataFrame]] | None = None,
    made: list[str] | None = None,
) -> DataFrame:
    """Publish the datasets anew and report what that changed: rows before and after, and whether they differ.

    Each version is compared with the one before it. The replaced versions that this process
    wrote itself, as listed in ``made`` by earlier calls, are removed at the end. Older ones
    stay for their owner to remove once no reader uses them. A version that was removed or
    never existed counts as no rows.
    """
    chosen = DASHBOARD_DATASETS if datasets is None else datasets
    earlier, report = list(made or ()), []
    publish_dashboard_datasets(spark, t, target, run, chosen, made)
    for name in chosen:
        folder = f"{target.rstrip('/')}/{name}"
        paths = [version_path(folder, v) for v in committed_versions(spark, folder)[-2:]]
        after = spark.read.parquet(paths[-1])
        before = spark.read.parquet(paths[0]) if len(paths) > 1 else after.limit(0)
        report.append((name, before.count(), after.count(), not same_rows(before, after)))
        if paths[0] in earlier and len(paths) > 1:
            remove_own(spark, paths[0])
    fields = [("dataset", StringType()), ("rows_before", LongType()), ("rows_after", LongType()), ("changed", BooleanType())]
    return spark.createDataFrame(report, StructType([StructField(*f) for f in fields]))


def _dataset_sql(name: str) -> str:
    modules = (customers, fulfilment, geography, payments, products, rfm, sales, summary)
    for module in modules:
        sql = getattr(module, f"{name.upper()}_SQL", None)
        if sql is not None:
            return sql
    raise KeyError(name)


PUBLISH_DASHBOARD_DATASETS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, count(*) AS rows_written FROM ({_dataset_sql(name)}) AS part"
    for name in DASHBOARD_DATASETS
)
