"""Declared schemas of the bronze and silver tables and the gold relations.

Every column is nullable; no schema is ever inferred from data.
"""

from pyspark.sql import types as T

SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """Schema from 'name TYPE, ...' text; every field nullable."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


def extended(schema: T.StructType, spec: str) -> T.StructType:
    """A new schema: ``schema`` followed by the fields in ``spec`` ('name TYPE, ...')."""
    return T.StructType([*schema.fields, *_schema(spec).fields])


BRONZE = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt DATE, prd_end_dt DATE"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt STRING, "
        "sls_ship_dt STRING, sls_due_dt STRING, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": _schema("CID STRING, BDATE DATE, GEN STRING"),
    "erp_loc_a101": _schema("CID STRING, CNTRY STRING"),
    "erp_px_cat_g1v2": _schema("ID STRING, CAT STRING, SUBCAT STRING, MAINTENANCE STRING"),
}

SILVER = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
        "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "erp_cust_az12": _schema("cid STRING, birth_dt DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_loc_a101": _schema("cid STRING, country STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_px_cat_g1v2": _schema(
        "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ"
    ),
}

GOLD = {
    "dim_customers": _schema(
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, firstname STRING, "
        "lastname STRING, marital_status STRING, gender STRING, birth_date STRING, "
        "country STRING, create_date DATE"
    ),
    "dim_products": _schema(
        "product_key BIGINT, product_id BIGINT, category_id STRING, product_number STRING, "
        "product_name STRING, cost INT, line STRING, category STRING, sub_category STRING, "
        "maintenance STRING, start_dt DATE, end_dt DATE"
    ),
    "fact_sales": _schema(
        "order_id BIGINT, order_number STRING, product_key STRING, customer_id BIGINT, "
        "order_date DATE, ship_date DATE, due_date DATE, sales INT, quantity INT, price INT"
    ),
}

# The CRM's newer extract of sales lines, beside crm_sales_details.
SALES_LINES = _schema(
    "sls_ord_num STRING, sls_line_num BIGINT, sls_prd_key STRING, sls_cust_id BIGINT, sls_channel STRING, "
    "sls_order_dt STRING, sls_ship_dt STRING, sls_due_dt STRING, sls_sales INT, sls_quantity INT, sls_price INT, "
    "sls_sent_dt DATE"
)
SILVER_SALES_LINES = _schema(
    "sls_ord_num STRING, sls_line_num BIGINT, sls_prd_key STRING, sls_cust_id BIGINT, sls_channel STRING, "
    "sls_order_dt DATE, sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
    "dwh_create_date TIMESTAMP_NTZ"
)

AUDIT = _schema(
    "layer STRING, table_name STRING, status STRING, rows_loaded BIGINT, rows_rejected BIGINT, "
    "started_at TIMESTAMP_NTZ, seconds DOUBLE, error STRING, run_id STRING, error_code STRING, error_state STRING"
)
RUNS = _schema("run_id STRING, layer STRING, started_at TIMESTAMP_NTZ, total_seconds DOUBLE")
DELIVERIES = _schema(
    "delivery STRING, table_name STRING, rows_before BIGINT, rows_delivered BIGINT, passed INT, published INT, "
    "version STRING, decided_at TIMESTAMP_NTZ"
)

# Text limit of every stored text column in the source systems.
TEXT_LIMIT = 50
