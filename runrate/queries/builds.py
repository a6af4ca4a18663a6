"""End-to-end jobs that build, test and report on the marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from runrate.functions import money
from runrate.operators.frames import union_with_label
from runrate.plans import checked_build as checked
from runrate.plans import quality
from runrate.plans.build import (
    build,
    build_missing_marts,
    measure,
    register_release_views,
    register_views,
    read_published_models,
    read_models_from_marts,
)
from runrate.plans.delivered_build import build_from_lines
from runrate.plans.kpi_report import KPIS, publish_kpis
from runrate.plans.models import FACT_AMOUNT_COLUMNS, MARTS, STAGING_MODELS
from runrate.queries.defaults import AS_OF, load_models, get_warehouse
from runrate.sources.tables import check_raw_tables, read_table
from runrate.sources.warehouse import TABLE_LAYOUTS


def build_marts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Write the six marts, register all ten models as SQL views and return per-model statistics."""
    check_raw_tables(spark, source)
    snapshot = build(
        get_warehouse(spark, output), load_models(spark, source, as_of), strict=strict
    )
    register_views(read_published_models(snapshot))
    layer = when(col("model").isin(*STAGING_MODELS), "staging").otherwise("mart")
    model_stats = measure(read_models_from_marts(snapshot))
    return model_stats.select("model", layer.alias("layer"), "row_count", "mrr_total")


def checked_build(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Build each model only if its upstream models passed their tests, and return each status."""
    check_raw_tables(spark, source)
    warehouse = get_warehouse(spark, output)
    checked.checked_build(warehouse, load_models(spark, source, as_of))
    return warehouse.read(checked.BUILD_STATUS_TABLE)


def build_from_deliveries(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Build from overlapping delivered files and return the staging and mart quality report."""
    warehouse = get_warehouse(spark, output)
    build_from_lines(warehouse, read_table(spark, source, "extract_lines"), as_of)
    register_release_views(warehouse)
    return warehouse.read(quality.QUALITY_REPORT_TABLE)


def quality_report(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Run all declared data tests without writing the models, then write and return the report."""
    with get_warehouse(spark, output).publish() as draft:
        quality.store_report(
            draft, load_models(spark, source, as_of).by_name(*STAGING_MODELS, *MARTS)
        )
    return draft.read(quality.QUALITY_REPORT_TABLE)


def kpi_report(
    spark: SparkSession, source: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Compute all ten KPIs from the stored marts, then write and return them as one table.

    Existing marts are not modified. Missing marts are built first, as of ``as_of``.
    """
    warehouse = get_warehouse(spark, output)
    required_marts = {mart for _, inputs in KPIS.values() for mart in inputs}
    build_missing_marts(warehouse, load_models(spark, source, as_of), required_marts)
    return publish_kpis(warehouse)


def write_partitioned(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the order and monthly facts partitioned by month and return partition statistics."""
    facts = ("fct_orders", "fct_mrr_monthly")
    snapshot = build(
        get_warehouse(spark, output), load_models(spark, source), only=facts
    )

    def summarize_partitions(fact: str) -> DataFrame:
        return (
            snapshot.read(fact)
            .groupBy(col(TABLE_LAYOUTS[fact].month).alias("month_date"))
            .agg(
                count("*").alias("row_count"),
                count_distinct("client_id").alias("clients"),
                money.total(FACT_AMOUNT_COLUMNS[fact]).alias("mrr"),
            )
        )

    return union_with_label(
        {fact: summarize_partitions(fact) for fact in facts}, "table_name"
    )
