"""Data-quality checks over the six extracts and their cleansed forms.

Each check reads a table once and folds all of its rules into one grouped
aggregation; lists of offending keys come from grouped counts or anti/semi
joins, never from collecting rows.  Checks that compare raw and cleansed
values compute both in the same projection of the raw row, so no join is
needed to pair them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions import codes
from kiln.functions.cleanse import decode_codes, normalize_aliases, read_yyyymmdd, trim_spaces
from kiln.operators.keys import may_repeat
from kiln.plans.model import SalesModel
from kiln.plans.silver import sales_dates, with_repaired_measures
from kiln.schemas import BRONZE, SOURCE_TABLES, TEXT_LIMIT


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def text_columns(table: str) -> list[str]:
    return [f.name for f in BRONZE[table].fields if f.dataType.typeName() == "string"]


def _padded(c: Column) -> Column:
    return c.startswith(" ") | c.endswith(" ")


def measure_pairs(m: SalesModel) -> DataFrame:
    """Each raw sales row with its corrected measures, computed in the same projection."""
    raw = m.bronze["crm_sales_details"].select("sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price")
    repaired = with_repaired_measures(raw, "corrected", ("sales", "quantity", "price"))
    return repaired.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_sales").alias("raw_sales"),
        F.col("sls_quantity").alias("raw_quantity"),
        F.col("sls_price").alias("raw_price"),
        "sales",
        "quantity",
        "price",
    )


def _mismatch(df: DataFrame) -> Column:
    return ~(
        F.col("raw_sales").eqNullSafe(F.col("sales"))
        & F.col("raw_quantity").eqNullSafe(F.col("quantity"))
        & F.col("raw_price").eqNullSafe(F.col("price"))
    )


def sales_rule_counts(sales: DataFrame) -> DataFrame:
    """One row: rows, lines with an unusable date, shipped before ordered, and repaired measures."""
    order_dt, ship_dt, due_dt = sales_dates(
        F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt"), "corrected"
    )
    dated = sales.select(
        order_dt.alias("_o"), ship_dt.alias("_s"), due_dt.alias("_d"), "sls_sales", "sls_quantity", "sls_price"
    )
    flagged = with_repaired_measures(dated, "corrected", ("_rs", "_rq", "_rp"))
    mismatch = ~(
        F.col("sls_sales").eqNullSafe(F.col("_rs"))
        & F.col("sls_quantity").eqNullSafe(F.col("_rq"))
        & F.col("sls_price").eqNullSafe(F.col("_rp"))
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(F.col("_o").isNull() | F.col("_s").isNull() | F.col("_d").isNull()).alias("bad_date"),
        F.count_if(F.col("_s") < F.col("_o")).alias("ship_before_order"),
        F.count_if(mismatch).alias("measure_mismatch"),
    )


def sales_checks(m: SalesModel) -> DataFrame:
    """One row of sales-line violation counts: dates, measures, orphans and repeats.

    Identical lines are collapsed first (copies merge map-side, so a line
    delivered many times never piles up in one task); every rule is then
    evaluated once per distinct line and weighted by its copy count.  Only lines
    that may have a copy are grouped whole, so that a task need not hold all others.
    """
    sales = m.bronze["crm_sales_details"]
    marked = may_repeat(sales)
    single = marked.where("NOT _may_repeat").select(*sales.columns, F.lit(1).cast("bigint").alias("_n"))
    distinct = single.union(marked.where("_may_repeat").groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_n")))
    cust = m.bronze["crm_cust_info"].where(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("_c")).distinct()
    prod = m.products.where(F.col("prd_key").isNotNull()).select(F.col("prd_key").alias("_p")).distinct()
    linked = distinct.join(cust, F.col("sls_cust_id") == F.col("_c"), "left").join(
        prod, F.col("sls_prd_key") == F.col("_p"), "left"
    )
    order_dt, ship_dt, due_dt = sales_dates(
        F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt"), "corrected"
    )
    dated = linked.select(
        "_n",
        order_dt.alias("_o"),
        ship_dt.alias("_s"),
        due_dt.alias("_d"),
        (F.col("_c").isNull() | F.col("_p").isNull()).alias("_orphan"),
        "sls_sales",
        "sls_quantity",
        "sls_price",
    )
    flagged = with_repaired_measures(dated, "corrected", ("_rs", "_rq", "_rp"))
    mismatch = ~(
        F.col("sls_sales").eqNullSafe(F.col("_rs"))
        & F.col("sls_quantity").eqNullSafe(F.col("_rq"))
        & F.col("sls_price").eqNullSafe(F.col("_rp"))
    )

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0))

    return flagged.agg(
        F.sum("_n").alias("checked_rows"),
        weighted(F.col("_o").isNull() | F.col("_s").isNull() | F.col("_d").isNull()).alias("bad_date"),
        weighted(F.col("_s") < F.col("_o")).alias("ship_before_order"),
        weighted(mismatch).alias("measure_mismatch"),
        weighted(F.col("_orphan")).alias("orphan"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_line"),
    )


def measure_mismatch_check(m: SalesModel) -> DataFrame:
    """Sales lines whose amount, quantity or price the corrected repair changed."""
    pairs = measure_pairs(m)
    return pairs.where(_mismatch(pairs)).withColumn(
        "status", F.when(F.col("sales").isNull(), "unrepairable").otherwise("repaired")
    )


def _orphan_flags(m: SalesModel) -> DataFrame:
    cust = m.bronze["crm_cust_info"].where(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("_c")).distinct()
    prod = m.products.where(F.col("prd_key").isNotNull()).select(F.col("prd_key").alias("_p")).distinct()
    sales = m.bronze["crm_sales_details"]
    joined = sales.join(cust, F.col("sls_cust_id") == F.col("_c"), "left").join(
        prod, F.col("sls_prd_key") == F.col("_p"), "left"
    )
    return joined.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        F.col("_c").isNull().alias("unknown_customer"),
        F.col("_p").isNull().alias("unknown_product"),
    )


def orphan_sales(m: SalesModel) -> DataFrame:
    """Sales lines naming an unknown customer id or an unknown product number."""
    return _orphan_flags(m).where(F.col("unknown_customer") | F.col("unknown_product"))


def category_lookup_gaps(m: SalesModel) -> DataFrame:
    """Category ids used by products but missing from the lookup, with their volume."""
    known = m.categories.select(F.col("id"))
    gaps = m.products.where(F.col("cat_id").isNotNull()).join(known, F.col("cat_id") == F.col("id"), "left_anti")
    per_cat = gaps.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("versions"), F.count_distinct("prd_key").alias("product_numbers")
    )
    lines = m.sales_linked.where(F.col("_v_cat_id").isNotNull()).groupBy(F.col("_v_cat_id").alias("cat_id")).agg(
        F.count(F.lit(1)).alias("_lines")
    )
    return per_cat.join(lines, "cat_id", "left").select(
        "cat_id", "versions", "product_numbers", F.coalesce(F.col("_lines"), F.lit(0)).alias("sales_lines")
    )


def _long(table: str, wide: DataFrame, rules: list[str]) -> DataFrame:
    """(table_name, rule, violations) rows from a one-row frame with one column per rule."""
    pairs = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in rules)
    return wide.selectExpr(f"'{table}' AS table_name", f"stack({len(rules)}, {pairs}) AS (rule, violations)")


def quality_report(m: SalesModel) -> DataFrame:
    """Violations per table and rule across the six extracts, every rule listed."""
    b = m.bronze
    as_of_day = F.to_date(F.lit(m.as_of).cast("timestamp_ntz"))
    parts: list[DataFrame] = []

    cust_text = [F.col(c) for c in text_columns("crm_cust_info")]
    padded_row = reduce(lambda a, c: a | F.coalesce(_padded(c), F.lit(False)), cust_text, F.lit(False))
    parts.append(
        _long(
            "crm_cust_info",
            b["crm_cust_info"].agg(
                F.count_if(F.col("cst_id").isNull()).alias("null_id"),
                (F.count("cst_id") - F.count_distinct("cst_id")).alias("duplicate_id"),
                F.count_if(padded_row).alias("padded_text"),
            ),
            ["null_id", "duplicate_id", "padded_text"],
        )
    )

    parts.append(
        _long(
            "crm_prd_info",
            b["crm_prd_info"].agg(
                F.count_if(F.col("prd_end_dt") < F.col("prd_start_dt")).alias("end_before_start"),
                F.count_if(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).alias("missing_cost"),
            ),
            ["end_before_start", "missing_cost"],
        )
    )
    gap_ids = category_lookup_gaps(m).select(F.col("cat_id").alias("_gap"))
    flagged = m.products.select("cat_id").join(gap_ids, F.col("cat_id") == F.col("_gap"), "left")
    parts.append(_long("crm_prd_info", flagged.agg(F.count("_gap").alias("unknown_category")), ["unknown_category"]))

    parts.append(
        _long(
            "crm_sales_details",
            sales_checks(m),
            ["bad_date", "ship_before_order", "measure_mismatch", "orphan", "repeated_line"],
        )
    )

    crm_keys = m.customers.select(F.col("cst_key").alias("_k")).where(F.col("_k").isNotNull()).distinct()

    def unmatched(silver_df: DataFrame) -> DataFrame:
        joined = silver_df.join(crm_keys, F.col("cid") == F.col("_k"), "left")
        return joined.agg(F.count_if(F.col("_k").isNull()).alias("unmatched_id"))

    parts.append(
        _long("erp_cust_az12", b["erp_cust_az12"].agg(F.count_if(F.col("BDATE") > as_of_day).alias("future_birth")), ["future_birth"])
    )
    parts.append(_long("erp_cust_az12", unmatched(m.demographics), ["unmatched_id"]))
    parts.append(_long("erp_loc_a101", unmatched(m.locations), ["unmatched_id"]))
    parts.append(
        _long(
            "erp_px_cat_g1v2",
            b["erp_px_cat_g1v2"].agg((F.count(F.lit(1)) - F.count_distinct("ID")).alias("duplicate_id")),
            ["duplicate_id"],
        )
    )

    checked = _union(
        [b[t].agg(F.count(F.lit(1)).alias("checked_rows")).select(F.lit(t).alias("table_name"), "checked_rows") for t in SOURCE_TABLES]
    )
    return _union(parts).join(checked, "table_name").select(
        "table_name", "rule", F.col("violations").cast("bigint"), F.col("checked_rows").cast("bigint")
    )


DUPLICATE_KEYS = {
    "crm_cust_info": "cst_id",
    "crm_prd_info": "prd_id",
    "erp_cust_az12": "CID",
    "erp_loc_a101": "CID",
    "erp_px_cat_g1v2": "ID",
}


def duplicate_keys_check(m: SalesModel) -> DataFrame:
    """Key values found on more than one row, with how many distinct whole rows they carry."""
    parts = []
    for table, key in DUPLICATE_KEYS.items():
        df = m.bronze[table].where(F.col(key).isNotNull())
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy(key).agg(
            F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            per_key.where(F.col("copies") >= 2).select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.col(key).cast("string").alias("key_value"),
                "copies",
                "distinct_rows",
            )
        )
    return _union(parts)


def _per_text_column(m: SalesModel, measures) -> DataFrame:
    """One row per text column of the six extracts, from one aggregation per table."""
    parts = []
    for table in SOURCE_TABLES:
        cols = text_columns(table)
        df = m.bronze[table]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(cols):
            for name, fn in measures.items():
                aggs.append(fn(F.col(c)).alias(f"{name}_{i}"))
        wide = df.agg(*aggs)
        structs = [
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"{n}_{i}").alias(n) for n in measures])
            for i, c in enumerate(cols)
        ]
        long = wide.select("rows", F.explode(F.array(*structs)).alias("_c")).select(
            F.lit(table).alias("table_name"), "_c.*", "rows"
        )
        parts.append(long)
    return _union(parts)


def unwanted_spaces_check(m: SalesModel) -> DataFrame:
    """Padded, blank and NULL counts for every text column of the six extracts."""
    measures = {
        "padded": lambda c: F.count_if(_padded(c)),
        "blank": lambda c: F.count_if(trim_spaces(c) == F.lit("")),
        "nulls": lambda c: F.count_if(c.isNull()),
    }
    return _per_text_column(m, measures).select(
        "table_name", "column_name", "padded", "blank", "nulls", F.col("rows").cast("bigint")
    )


def text_length_check(m: SalesModel, limit: int = TEXT_LIMIT) -> DataFrame:
    """Text columns holding values longer than the source systems' limit."""
    measures = {
        "too_long": lambda c: F.count_if(F.char_length(c) > limit),
        "max_length": lambda c: F.max(F.char_length(c)),
    }
    out = _per_text_column(m, measures)
    return out.where(F.col("too_long") > 0).select(
        "table_name", "column_name", F.col("too_long").cast("bigint"), F.col("max_length").cast("int")
    )


CODED_COLUMNS = [
    ("crm_cust_info", "cst_marital_status", lambda c: decode_codes(c, codes.MARITAL_STATUS)),
    ("crm_cust_info", "cst_gndr", lambda c: decode_codes(c, codes.CRM_GENDER)),
    ("crm_prd_info", "prd_line", lambda c: decode_codes(c, codes.PRODUCT_LINE)),
    ("erp_cust_az12", "GEN", lambda c: decode_codes(c, codes.ERP_GENDER)),
    ("erp_loc_a101", "CNTRY", lambda c: normalize_aliases(c, codes.COUNTRY_ALIASES)),
    ("erp_px_cat_g1v2", "MAINTENANCE", trim_spaces),
]


def code_domain_check(m: SalesModel) -> DataFrame:
    """Distinct raw values of coded columns, what cleansing makes of them, and fall-throughs."""
    parts = []
    for table, column, rule in CODED_COLUMNS:
        counted = m.bronze[table].groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        mapped = rule(F.col("raw_value"))
        parts.append(
            counted.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "raw_value",
                "rows",
                mapped.alias("mapped_value"),
                (
                    (mapped == F.lit(codes.NOT_AVAILABLE))
                    & F.col("raw_value").isNotNull()
                    & (trim_spaces(F.col("raw_value")) != F.lit(""))
                ).alias("unmapped"),
            )
        )
    return _union(parts).withColumn("unmapped", F.coalesce(F.col("unmapped"), F.lit(False)))


def date_defect(text: Column) -> Column:
    """First matching defect of a yyyyMMdd date text, or 'ok'."""
    return (
        F.when(text.isNull(), "null")
        .when(trim_spaces(text) == F.lit("0"), "zero")
        .when(_padded(text), "padded")
        .when(F.char_length(text) != 8, "length")
        .when(read_yyyymmdd(text).isNull(), "not_a_date")
        .otherwise("ok")
    )


def invalid_sales_dates(m: SalesModel) -> DataFrame:
    """Row counts per sales date column and defect class."""
    cols = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    sales = m.bronze["crm_sales_details"]
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), date_defect(F.col(c)).alias("reason")) for c in cols])
    )
    return sales.select(pairs.alias("_p")).groupBy("_p.column_name", "_p.reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


def key_reconciliation(m: SalesModel) -> DataFrame:
    """CRM customer numbers against the aligned ids of each ERP customer table."""
    crm = m.customers.where(F.col("cst_key").isNotNull()).select(F.col("cst_key").alias("_k")).distinct().withColumn(
        "_crm", F.lit(True)
    )
    parts = []
    for source, df in (("demographics", m.demographics), ("locations", m.locations)):
        erp = df.where(F.col("cid").isNotNull()).groupBy(F.col("cid").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        both = crm.join(erp, "_k", "full_outer")
        parts.append(
            both.agg(
                F.count_if(F.col("_crm")).alias("crm_keys"),
                F.count("_n").alias("erp_ids"),
                F.count_if(F.col("_crm") & F.col("_n").isNotNull()).alias("matched"),
                F.count_if(F.col("_crm") & F.col("_n").isNull()).alias("crm_only"),
                F.count_if(F.col("_crm").isNull() & F.col("_n").isNotNull()).alias("erp_only"),
                F.count_if(F.col("_n") > 1).alias("repeated_ids"),
            ).select(F.lit(source).alias("source"), "*")
        )
    return _union(parts)


def validity_overlap_check(m: SalesModel) -> DataFrame:
    """Pairs of versions of one product number whose validity periods intersect.

    Versions of one number are few, so the equi-join on the number stays
    small per key; the period test is applied as the join condition.
    """
    v = m.products.select("prd_id", "prd_key", "cat_id", "prd_start_dt", "prd_end_dt")
    a, b = v.alias("a"), v.alias("b")

    def nonempty(x):
        return F.col(f"{x}.prd_end_dt").isNull() | (F.col(f"{x}.prd_start_dt") < F.col(f"{x}.prd_end_dt"))

    cond = (
        (F.col("a.prd_key") == F.col("b.prd_key"))
        & (F.col("a.prd_id") < F.col("b.prd_id"))
        & nonempty("a")
        & nonempty("b")
        & (F.col("b.prd_end_dt").isNull() | (F.col("a.prd_start_dt") < F.col("b.prd_end_dt")))
        & (F.col("a.prd_end_dt").isNull() | (F.col("b.prd_start_dt") < F.col("a.prd_end_dt")))
    )
    return a.join(b, cond).select(
        F.col("a.prd_key").alias("product_number"),
        F.col("a.prd_id").alias("prd_id_a"),
        F.col("b.prd_id").alias("prd_id_b"),
        F.col("a.cat_id").alias("cat_id_a"),
        F.col("b.cat_id").alias("cat_id_b"),
    )


def duplicate_sales_lines(m: SalesModel) -> DataFrame:
    """Sales lines delivered more than once (all nine columns equal), with their copy count."""
    sales = m.bronze["crm_sales_details"]
    possible = may_repeat(sales).where("_may_repeat")
    return possible.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


PROFILED_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]


def profile_differences(m: SalesModel) -> DataFrame:
    """How often the literal and corrected cleansing profiles disagree, per output column."""
    sales = m.bronze["crm_sales_details"]
    both = cleanse_pair(sales)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(PROFILED_COLUMNS):
        lv, cv = F.col(f"l_{c}"), F.col(f"c_{c}")
        aggs += [
            F.count_if(~lv.eqNullSafe(cv)).alias(f"d{i}"),
            F.count_if(lv.isNull()).alias(f"l{i}"),
            F.count_if(cv.isNull()).alias(f"c{i}"),
        ]
    wide = both.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"d{i}").alias("differing"),
            F.col(f"l{i}").alias("literal_nulls"),
            F.col(f"c{i}").alias("corrected_nulls"),
        )
        for i, c in enumerate(PROFILED_COLUMNS)
    ]
    return wide.select("rows", F.explode(F.array(*structs)).alias("_c")).select(
        "_c.column_name", "_c.differing", "_c.literal_nulls", "_c.corrected_nulls", "rows"
    )


def cleanse_pair(sales: DataFrame) -> DataFrame:
    """Each raw sales row's literal (``l_*``) and corrected (``c_*``) values side by side."""
    raw = [F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")]
    lit_dates = sales_dates(*raw, "literal")
    cor_dates = sales_dates(*raw, "corrected")
    dated = sales.select(
        *[d.alias(f"l_{c}") for d, c in zip(lit_dates, PROFILED_COLUMNS[:3])],
        *[d.alias(f"c_{c}") for d, c in zip(cor_dates, PROFILED_COLUMNS[:3])],
        "sls_sales",
        "sls_quantity",
        "sls_price",
    )
    staged = with_repaired_measures(dated, "literal", tuple(f"l_{c}" for c in PROFILED_COLUMNS[3:]))
    return with_repaired_measures(staged, "corrected", tuple(f"c_{c}" for c in PROFILED_COLUMNS[3:]))


def fact_duplication_impact(m: SalesModel) -> DataFrame:
    """Per product number: how much the literal fact inflates lines and sales."""
    lines = m.sales_literal.groupBy(F.col("sls_prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).alias("sales_lines"), F.sum("sls_sales").alias("_silver_sales")
    )
    versions = m.products.groupBy(F.col("prd_key").alias("_k")).agg(F.count(F.lit(1)).alias("versions"))
    joined = lines.join(versions, F.col("product_number") == F.col("_k"), "left")
    out = joined.select(
        "product_number",
        "sales_lines",
        (F.col("sales_lines") * F.coalesce(F.col("versions"), F.lit(1))).alias("fact_rows"),
        F.coalesce(F.col("versions"), F.lit(0)).cast("bigint").alias("versions"),
        (
            F.coalesce(F.col("_silver_sales") * F.coalesce(F.col("versions"), F.lit(1)), F.lit(0))
            - F.coalesce(F.col("_silver_sales"), F.lit(0))
        ).cast("bigint").alias("extra_sales"),
    )
    return out.where(F.col("fact_rows") > F.col("sales_lines"))


def layer_reconciliation(m: SalesModel) -> DataFrame:
    """Bronze against silver row counts per table, with every removed row explained.

    Only the customer build removes rows: those without an id, and older or
    repeated records of an id.  ``unexplained_rows`` must be 0; anything else
    means a silver build lost or invented rows.
    """
    silver_frames = {
        "crm_cust_info": m.customers,
        "crm_prd_info": m.products,
        "crm_sales_details": m.sales,
        "erp_cust_az12": m.demographics,
        "erp_loc_a101": m.locations,
        "erp_px_cat_g1v2": m.categories,
    }
    cust = m.bronze["crm_cust_info"]
    removed = cust.agg(
        F.count_if(F.col("cst_id").isNull()).alias("null_key_rows"),
        (F.count("cst_id") - F.count_distinct("cst_id")).alias("superseded_rows"),
    ).select(F.lit("crm_cust_info").alias("table_name"), "*")
    counts = _union(
        [
            m.bronze[t]
            .agg(F.count(F.lit(1)).alias("bronze_rows"))
            .select(F.lit(t).alias("table_name"), "bronze_rows")
            .join(
                silver_frames[t].agg(F.count(F.lit(1)).alias("silver_rows")).select(
                    F.lit(t).alias("table_name"), "silver_rows"
                ),
                "table_name",
            )
            for t in SOURCE_TABLES
        ]
    )
    out = counts.join(removed, "table_name", "left").fillna(0, subset=["null_key_rows", "superseded_rows"])
    return out.select(
        "table_name",
        "bronze_rows",
        "silver_rows",
        F.col("null_key_rows").cast("bigint"),
        F.col("superseded_rows").cast("bigint"),
        (F.col("bronze_rows") - F.col("silver_rows") - F.col("null_key_rows") - F.col("superseded_rows"))
        .cast("bigint")
        .alias("unexplained_rows"),
    )


def star_key_coverage(m: SalesModel) -> DataFrame:
    """Per order month: star-fact lines whose customer or product surrogate key is missing.

    A gold-level integrity check: every fact line should reach both
    dimensions.  Undated lines form their own row (month_start NULL).
    """
    star = m.fact_sales_star
    out = star.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("customer_key").isNull()).alias("missing_customer_key"),
        F.count_if(F.col("product_key").isNull()).alias("missing_product_key"),
        F.count_if(F.col("customer_key").isNotNull() & F.col("product_key").isNotNull()).alias("_complete"),
    )
    return out.select(
        "month_start",
        "lines",
        "missing_customer_key",
        "missing_product_key",
        (F.col("_complete") / F.col("lines")).cast("double").alias("complete_share"),
    )
