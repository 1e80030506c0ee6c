"""The warehouse's relations over one set of source tables, built lazily.

``SalesModel`` holds the six bronze DataFrames and derives silver and gold
DataFrames on first use.  Silver relations are logical plans, so Catalyst
prunes the columns and rows a query does not need.  Relations with surrogate
keys are sorted and stored once when they are first used.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kiln import DEFAULT_AS_OF
from kiln.plans import gold, silver
from kiln.schemas import SOURCE_TABLES
from kiln.sources.tables import read_source


class SalesModel:
    """Silver and gold relations derived from six bronze DataFrames."""

    def __init__(self, bronze: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF):
        missing = set(SOURCE_TABLES) - set(bronze)
        if missing:
            raise ValueError(f"missing bronze tables: {sorted(missing)}")
        self.bronze = bronze
        self.as_of = as_of

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> SalesModel:
        """Model over the Parquet source tables in ``folder``."""
        return cls({t: read_source(spark, folder, t) for t in SOURCE_TABLES}, as_of=as_of)

    # silver
    @cached_property
    def customers(self) -> DataFrame:
        return silver.silver_customers(self.bronze["crm_cust_info"], self.as_of)

    @cached_property
    def products(self) -> DataFrame:
        return silver.silver_products(self.bronze["crm_prd_info"], self.as_of)

    @cached_property
    def sales_literal(self) -> DataFrame:
        return silver.silver_sales(self.bronze["crm_sales_details"], self.as_of, "literal")

    @cached_property
    def sales(self) -> DataFrame:
        """Corrected silver sales lines."""
        return silver.silver_sales(self.bronze["crm_sales_details"], self.as_of, "corrected")

    @cached_property
    def demographics(self) -> DataFrame:
        return silver.silver_demographics(self.bronze["erp_cust_az12"], self.as_of)

    @cached_property
    def locations(self) -> DataFrame:
        return silver.silver_locations(self.bronze["erp_loc_a101"], self.as_of)

    @cached_property
    def categories(self) -> DataFrame:
        return silver.silver_categories(self.bronze["erp_px_cat_g1v2"], self.as_of)

    # gold
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.demographics, self.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products, self.categories)

    @cached_property
    def fact_sales_literal(self) -> DataFrame:
        return gold.fact_sales_literal(self.sales_literal, self.customers, self.products)

    @cached_property
    def fact_sales_corrected(self) -> DataFrame:
        return gold.fact_sales_corrected(self.sales, self.customers, self.products)

    @cached_property
    def sales_linked(self) -> DataFrame:
        """Corrected lines with ``_customer_id`` and the chosen version's ``_v_*`` columns."""
        return gold.sales_linked(self.sales, self.customers, self.products)

    @cached_property
    def fact_sales_star(self) -> DataFrame:
        return gold.fact_sales_star(self.sales_linked, self.dim_customers, self.dim_products)

    def fact_sales(self, profile: str) -> DataFrame:
        if profile == "literal":
            return self.fact_sales_literal
        if profile == "corrected":
            return self.fact_sales_corrected
        raise ValueError(f"profile must be one of {silver.PROFILES}, got {profile!r}")
