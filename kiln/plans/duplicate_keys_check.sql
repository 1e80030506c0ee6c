-- duplicate_keys_check: reference statement of the query's result (DuckDB dialect).
WITH keyed AS (
    SELECT 'crm_cust_info' AS table_name, 'cst_id' AS key_column, CAST(cst_id AS VARCHAR) AS key_value,
           md5(CAST((cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date) AS VARCHAR)) AS row_hash
    FROM crm_cust_info WHERE cst_id IS NOT NULL
    UNION ALL SELECT 'crm_prd_info', 'prd_id', CAST(prd_id AS VARCHAR),
           md5(CAST((prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt) AS VARCHAR))
    FROM crm_prd_info WHERE prd_id IS NOT NULL
    UNION ALL SELECT 'erp_cust_az12', 'CID', CID, md5(CAST((CID, BDATE, GEN) AS VARCHAR)) FROM erp_cust_az12 WHERE CID IS NOT NULL
    UNION ALL SELECT 'erp_loc_a101', 'CID', CID, md5(CAST((CID, CNTRY) AS VARCHAR)) FROM erp_loc_a101 WHERE CID IS NOT NULL
    UNION ALL SELECT 'erp_px_cat_g1v2', 'ID', ID, md5(CAST((ID, CAT, SUBCAT, MAINTENANCE) AS VARCHAR)) FROM erp_px_cat_g1v2 WHERE ID IS NOT NULL
)
SELECT table_name, key_column, key_value, count(*) AS copies, count(DISTINCT row_hash) AS distinct_rows
FROM keyed GROUP BY 1, 2, 3 HAVING count(*) >= 2
