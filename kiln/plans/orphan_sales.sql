-- orphan_sales: reference statement of the query's result (DuckDB dialect).
WITH silver_products AS (
    SELECT prd_id,
           replace(substr(raw_key, 1, 5), '-', '_') AS cat_id,
           substr(raw_key, 7) AS prd_key,
           trim(prd_nm, ' ') AS prd_nm,
           coalesce(prd_cost, 0) AS prd_cost,
           CASE upper(trim(prd_line, ' ')) WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'M' THEN 'Mountain' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
           prd_start_dt,
           next_start AS prd_end_dt,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM (
        SELECT prd_id, prd_key AS raw_key, prd_nm, prd_cost, prd_line, prd_start_dt,
               lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id) AS next_start
        FROM crm_prd_info
    ) v
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, unknown_customer, unknown_product FROM (
    SELECT s.*,
           s.sls_cust_id IS NULL OR s.sls_cust_id NOT IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL) AS unknown_customer,
           s.sls_prd_key IS NULL OR s.sls_prd_key NOT IN (SELECT prd_key FROM silver_products WHERE prd_key IS NOT NULL) AS unknown_product
    FROM crm_sales_details s
) f WHERE unknown_customer OR unknown_product
