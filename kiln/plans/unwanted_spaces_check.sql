-- unwanted_spaces_check: reference statement of the query's result (DuckDB dialect).
WITH src AS (SELECT 1)
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) FILTER (WHERE cst_key LIKE ' %' OR cst_key LIKE '% ') AS padded, count(*) FILTER (WHERE trim(cst_key, ' ') = '') AS blank, count(*) FILTER (WHERE cst_key IS NULL) AS nulls, count(*) AS rows FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) FILTER (WHERE cst_firstname LIKE ' %' OR cst_firstname LIKE '% ') AS padded, count(*) FILTER (WHERE trim(cst_firstname, ' ') = '') AS blank, count(*) FILTER (WHERE cst_firstname IS NULL) AS nulls, count(*) AS rows FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) FILTER (WHERE cst_lastname LIKE ' %' OR cst_lastname LIKE '% ') AS padded, count(*) FILTER (WHERE trim(cst_lastname, ' ') = '') AS blank, count(*) FILTER (WHERE cst_lastname IS NULL) AS nulls, count(*) AS rows FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) FILTER (WHERE cst_marital_status LIKE ' %' OR cst_marital_status LIKE '% ') AS padded, count(*) FILTER (WHERE trim(cst_marital_status, ' ') = '') AS blank, count(*) FILTER (WHERE cst_marital_status IS NULL) AS nulls, count(*) AS rows FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) FILTER (WHERE cst_gndr LIKE ' %' OR cst_gndr LIKE '% ') AS padded, count(*) FILTER (WHERE trim(cst_gndr, ' ') = '') AS blank, count(*) FILTER (WHERE cst_gndr IS NULL) AS nulls, count(*) AS rows FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) FILTER (WHERE prd_key LIKE ' %' OR prd_key LIKE '% ') AS padded, count(*) FILTER (WHERE trim(prd_key, ' ') = '') AS blank, count(*) FILTER (WHERE prd_key IS NULL) AS nulls, count(*) AS rows FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) FILTER (WHERE prd_nm LIKE ' %' OR prd_nm LIKE '% ') AS padded, count(*) FILTER (WHERE trim(prd_nm, ' ') = '') AS blank, count(*) FILTER (WHERE prd_nm IS NULL) AS nulls, count(*) AS rows FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) FILTER (WHERE prd_line LIKE ' %' OR prd_line LIKE '% ') AS padded, count(*) FILTER (WHERE trim(prd_line, ' ') = '') AS blank, count(*) FILTER (WHERE prd_line IS NULL) AS nulls, count(*) AS rows FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) FILTER (WHERE sls_ord_num LIKE ' %' OR sls_ord_num LIKE '% ') AS padded, count(*) FILTER (WHERE trim(sls_ord_num, ' ') = '') AS blank, count(*) FILTER (WHERE sls_ord_num IS NULL) AS nulls, count(*) AS rows FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) FILTER (WHERE sls_prd_key LIKE ' %' OR sls_prd_key LIKE '% ') AS padded, count(*) FILTER (WHERE trim(sls_prd_key, ' ') = '') AS blank, count(*) FILTER (WHERE sls_prd_key IS NULL) AS nulls, count(*) AS rows FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) FILTER (WHERE sls_order_dt LIKE ' %' OR sls_order_dt LIKE '% ') AS padded, count(*) FILTER (WHERE trim(sls_order_dt, ' ') = '') AS blank, count(*) FILTER (WHERE sls_order_dt IS NULL) AS nulls, count(*) AS rows FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) FILTER (WHERE sls_ship_dt LIKE ' %' OR sls_ship_dt LIKE '% ') AS padded, count(*) FILTER (WHERE trim(sls_ship_dt, ' ') = '') AS blank, count(*) FILTER (WHERE sls_ship_dt IS NULL) AS nulls, count(*) AS rows FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) FILTER (WHERE sls_due_dt LIKE ' %' OR sls_due_dt LIKE '% ') AS padded, count(*) FILTER (WHERE trim(sls_due_dt, ' ') = '') AS blank, count(*) FILTER (WHERE sls_due_dt IS NULL) AS nulls, count(*) AS rows FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'CID' AS column_name, count(*) FILTER (WHERE CID LIKE ' %' OR CID LIKE '% ') AS padded, count(*) FILTER (WHERE trim(CID, ' ') = '') AS blank, count(*) FILTER (WHERE CID IS NULL) AS nulls, count(*) AS rows FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'GEN' AS column_name, count(*) FILTER (WHERE GEN LIKE ' %' OR GEN LIKE '% ') AS padded, count(*) FILTER (WHERE trim(GEN, ' ') = '') AS blank, count(*) FILTER (WHERE GEN IS NULL) AS nulls, count(*) AS rows FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'CID' AS column_name, count(*) FILTER (WHERE CID LIKE ' %' OR CID LIKE '% ') AS padded, count(*) FILTER (WHERE trim(CID, ' ') = '') AS blank, count(*) FILTER (WHERE CID IS NULL) AS nulls, count(*) AS rows FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'CNTRY' AS column_name, count(*) FILTER (WHERE CNTRY LIKE ' %' OR CNTRY LIKE '% ') AS padded, count(*) FILTER (WHERE trim(CNTRY, ' ') = '') AS blank, count(*) FILTER (WHERE CNTRY IS NULL) AS nulls, count(*) AS rows FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'ID' AS column_name, count(*) FILTER (WHERE ID LIKE ' %' OR ID LIKE '% ') AS padded, count(*) FILTER (WHERE trim(ID, ' ') = '') AS blank, count(*) FILTER (WHERE ID IS NULL) AS nulls, count(*) AS rows FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'CAT' AS column_name, count(*) FILTER (WHERE CAT LIKE ' %' OR CAT LIKE '% ') AS padded, count(*) FILTER (WHERE trim(CAT, ' ') = '') AS blank, count(*) FILTER (WHERE CAT IS NULL) AS nulls, count(*) AS rows FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'SUBCAT' AS column_name, count(*) FILTER (WHERE SUBCAT LIKE ' %' OR SUBCAT LIKE '% ') AS padded, count(*) FILTER (WHERE trim(SUBCAT, ' ') = '') AS blank, count(*) FILTER (WHERE SUBCAT IS NULL) AS nulls, count(*) AS rows FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'MAINTENANCE' AS column_name, count(*) FILTER (WHERE MAINTENANCE LIKE ' %' OR MAINTENANCE LIKE '% ') AS padded, count(*) FILTER (WHERE trim(MAINTENANCE, ' ') = '') AS blank, count(*) FILTER (WHERE MAINTENANCE IS NULL) AS nulls, count(*) AS rows FROM erp_px_cat_g1v2
