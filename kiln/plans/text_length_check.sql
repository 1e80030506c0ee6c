-- text_length_check: reference statement of the query's result (DuckDB dialect).
WITH per_column AS (
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) FILTER (WHERE length(cst_key) > 50) AS too_long, CAST(max(length(cst_key)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) FILTER (WHERE length(cst_firstname) > 50) AS too_long, CAST(max(length(cst_firstname)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) FILTER (WHERE length(cst_lastname) > 50) AS too_long, CAST(max(length(cst_lastname)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) FILTER (WHERE length(cst_marital_status) > 50) AS too_long, CAST(max(length(cst_marital_status)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) FILTER (WHERE length(cst_gndr) > 50) AS too_long, CAST(max(length(cst_gndr)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) FILTER (WHERE length(prd_key) > 50) AS too_long, CAST(max(length(prd_key)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) FILTER (WHERE length(prd_nm) > 50) AS too_long, CAST(max(length(prd_nm)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) FILTER (WHERE length(prd_line) > 50) AS too_long, CAST(max(length(prd_line)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) FILTER (WHERE length(sls_ord_num) > 50) AS too_long, CAST(max(length(sls_ord_num)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) FILTER (WHERE length(sls_prd_key) > 50) AS too_long, CAST(max(length(sls_prd_key)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) FILTER (WHERE length(sls_order_dt) > 50) AS too_long, CAST(max(length(sls_order_dt)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) FILTER (WHERE length(sls_ship_dt) > 50) AS too_long, CAST(max(length(sls_ship_dt)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) FILTER (WHERE length(sls_due_dt) > 50) AS too_long, CAST(max(length(sls_due_dt)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'CID' AS column_name, count(*) FILTER (WHERE length(CID) > 50) AS too_long, CAST(max(length(CID)) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'GEN' AS column_name, count(*) FILTER (WHERE length(GEN) > 50) AS too_long, CAST(max(length(GEN)) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'CID' AS column_name, count(*) FILTER (WHERE length(CID) > 50) AS too_long, CAST(max(length(CID)) AS INTEGER) AS max_length FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'CNTRY' AS column_name, count(*) FILTER (WHERE length(CNTRY) > 50) AS too_long, CAST(max(length(CNTRY)) AS INTEGER) AS max_length FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'ID' AS column_name, count(*) FILTER (WHERE length(ID) > 50) AS too_long, CAST(max(length(ID)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'CAT' AS column_name, count(*) FILTER (WHERE length(CAT) > 50) AS too_long, CAST(max(length(CAT)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'SUBCAT' AS column_name, count(*) FILTER (WHERE length(SUBCAT) > 50) AS too_long, CAST(max(length(SUBCAT)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'MAINTENANCE' AS column_name, count(*) FILTER (WHERE length(MAINTENANCE) > 50) AS too_long, CAST(max(length(MAINTENANCE)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
)
SELECT * FROM per_column WHERE too_long > 0
