"""Ready-to-run queries: each takes a SparkSession and the folder of source tables.

The folder holds one Parquet table per extract (``crm_cust_info.parquet`` and
so on).  Parameters that a query needs beyond the folder take their
documented defaults: load time ``kiln.DEFAULT_AS_OF``, report date
2025-01-01, literal or corrected profile as the query's name says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln import DEFAULT_AS_OF
from kiln.plans import approx, baskets, models, quality, reports, silver
from kiln.plans.model import SalesModel
from kiln.schemas import SALES_LINES
from kiln.session import warehouse_dir, work_dir
from kiln.sources.batches import BatchLog
from kiln.sources.store import TableStore
from kiln.sources.tables import table_path
from kiln.streaming import merges


def _model(spark: SparkSession, source_dir: str) -> SalesModel:
    return SalesModel.from_folder(spark, source_dir)


def _stored(spark: SparkSession, layer: str, name: str, frame: DataFrame) -> DataFrame:
    """Replace the warehouse table ``layer.name`` with ``frame`` and read it back."""
    store = TableStore(spark, warehouse_dir(spark))
    store.replace(layer, name, frame)
    return store.read(layer, name)


def _published(spark: SparkSession, name: str, frame: DataFrame) -> DataFrame:
    """Register ``frame`` as the view ``name``; nothing is stored."""
    frame.createOrReplaceTempView(name)
    return spark.table(name)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "silver", "crm_cust_info", _model(spark, source_dir).customers)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "silver", "crm_prd_info", _model(spark, source_dir).products)


def silver_sales_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "silver", "crm_sales_details", _model(spark, source_dir).sales_literal)


def silver_sales_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "silver", "crm_sales_details", _model(spark, source_dir).sales)


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "silver", "erp_cust_az12", _model(spark, source_dir).demographics)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "silver", "erp_loc_a101", _model(spark, source_dir).locations)


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "silver", "erp_px_cat_g1v2", _model(spark, source_dir).categories)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, "dim_customers", _model(spark, source_dir).dim_customers)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, "dim_products", _model(spark, source_dir).dim_products)


def fact_sales_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, "fact_sales", _model(spark, source_dir).fact_sales_literal)


def fact_sales_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).fact_sales_corrected


def fact_sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star-schema fact, stored as a gold table for reporting."""
    return _stored(spark, "gold", "fact_sales_star", _model(spark, source_dir).fact_sales_star)


def _report(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_model(spark, source_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


customer_behavior = _report(reports.customer_behavior)
product_performance = _report(reports.product_performance)
top_products_per_category = _report(reports.top_products_per_category)
sales_trends = _report(reports.sales_trends)
customer_segments_rfm = _report(reports.customer_segments_rfm)
cohort_retention = _report(reports.cohort_retention)
new_vs_returning_customers = _report(reports.new_vs_returning_customers)
sales_by_country = _report(reports.sales_by_country)
country_year_cube = _report(reports.country_year_cube)
category_rollup = _report(reports.category_rollup)
yoy_category_growth = _report(reports.yoy_category_growth)
basket_size_distribution = _report(reports.basket_size_distribution)
revenue_concentration = _report(reports.revenue_concentration)
customer_age_bands = _report(reports.customer_age_bands)
demographic_breakdown = _report(reports.demographic_breakdown)
moving_average_revenue = _report(reports.moving_average_revenue)
fulfilment_lead_times = _report(reports.fulfilment_lead_times)
price_history_changes = _report(reports.price_history_changes)
margin_by_line = _report(reports.margin_by_line)
order_value_anomalies = _report(reports.order_value_anomalies)
customer_order_gaps = _report(reports.customer_order_gaps)
product_lifecycle = _report(reports.product_lifecycle)
customer_360 = _report(reports.customer_360)

def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The data-quality checklist, stored as a table for this run."""
    return _stored(spark, "quality", "quality_report", quality.quality_report(_model(spark, source_dir)))
duplicate_keys_check = _report(quality.duplicate_keys_check)
unwanted_spaces_check = _report(quality.unwanted_spaces_check)
text_length_check = _report(quality.text_length_check)
code_domain_check = _report(quality.code_domain_check)
invalid_sales_dates = _report(quality.invalid_sales_dates)
measure_mismatch_check = _report(quality.measure_mismatch_check)
orphan_sales = _report(quality.orphan_sales)
key_reconciliation = _report(quality.key_reconciliation)
validity_overlap_check = _report(quality.validity_overlap_check)
category_lookup_gaps = _report(quality.category_lookup_gaps)
duplicate_sales_lines = _report(quality.duplicate_sales_lines)
profile_differences = _report(quality.profile_differences)
fact_duplication_impact = _report(quality.fact_duplication_impact)


def export_fact_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corrected fact partitioned by order year under the shared work folder."""
    from kiln.plans.jobs import export_fact_by_year as export

    return export(_model(spark, source_dir).fact_sales_corrected, work_dir(spark, "fact_by_year"))


approx_distinct_buyers_monthly = _report(approx.approx_distinct_buyers_monthly)
approx_price_quantiles = _report(approx.approx_price_quantiles)
approx_top_products = _report(approx.approx_top_products)
frequent_itemsets = _report(baskets.frequent_itemsets)
association_rules = _report(baskets.association_rules)
customer_kmeans_segments = _report(models.customer_kmeans_segments)
revenue_forecast = _report(models.revenue_forecast)
churn_prediction = _report(models.churn_prediction)
product_recommendations = _report(models.product_recommendations)


def sample_sales_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw the audit sample and store it under the shared work folder for auditors."""

    folder = work_dir(spark, "sales_audit_sample")
    approx.sample_sales_audit(_model(spark, source_dir)).write.parquet(folder)
    return spark.read.parquet(folder)

late_shipments_by_country = _report(reports.late_shipments_by_country)
revenue_change_drivers = _report(reports.revenue_change_drivers)


def silver_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newer sales extract with one current row per order line, stored as a silver table."""
    lines = spark.read.schema(SALES_LINES).parquet(table_path(source_dir, "crm_sales_lines"))
    return _stored(spark, "silver", "crm_sales_lines", silver.silver_sales_lines(lines, DEFAULT_AS_OF))


def sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and lines per sales channel of the newer sales extract."""
    lines = spark.read.schema(SALES_LINES).parquet(table_path(source_dir, "crm_sales_lines"))
    return reports.sales_by_channel(silver.silver_sales_lines(lines, DEFAULT_AS_OF))


def sales_layout_changeover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the sales fact of the older extract, then add the newer one's lines to it."""
    model, log = _model(spark, source_dir), BatchLog(spark, work_dir(spark, "sales_fact"))
    merges.append_sales(model.bronze["crm_sales_details"], log, ["crm_sales_details"], model.customers, model.products)
    lines = spark.read.schema(SALES_LINES).parquet(table_path(source_dir, "crm_sales_lines"))
    merges.add_sales_lines(log, ["crm_sales_lines"], silver.silver_sales_lines(lines, DEFAULT_AS_OF), model.customers, model.products)
    return merges.fact_with_lines(log)


layer_reconciliation = _report(quality.layer_reconciliation)
star_key_coverage = _report(quality.star_key_coverage)
