-- layer_reconciliation: reference statement of the query's result (DuckDB dialect).
WITH silver_customers AS (
    SELECT cst_id, cst_key,
           trim(cst_firstname, ' ') AS cst_firstname,
           trim(cst_lastname, ' ') AS cst_lastname,
           CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
           CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
           cst_create_date,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cst_id
            ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                     cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL
    ) ranked
    WHERE rn = 1
),
silver_products AS (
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
),
silver_sales_corrected AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           CASE WHEN regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(sls_order_dt, ' '), '%Y%m%d') AS DATE) END AS sls_order_dt,
           CASE WHEN regexp_full_match(trim(sls_ship_dt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(sls_ship_dt, ' '), '%Y%m%d') AS DATE) END AS sls_ship_dt,
           CASE WHEN regexp_full_match(trim(sls_due_dt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(sls_due_dt, ' '), '%Y%m%d') AS DATE) END AS sls_due_dt,
           CAST(CASE WHEN q2 IS NOT NULL AND p2 IS NOT NULL THEN q2 * p2 ELSE s1 END AS INTEGER) AS sls_sales,
           CAST(q2 AS INTEGER) AS sls_quantity,
           CAST(p2 AS INTEGER) AS sls_price,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM (
        SELECT *, coalesce(p1, nullif(s1 // q2, 0)) AS p2
        FROM (
            SELECT *, coalesce(q1, nullif(s1 // p1, 0)) AS q2
            FROM (
                SELECT *, nullif(abs(CAST(sls_sales AS BIGINT)), 0) AS s1,
                       nullif(abs(CAST(sls_quantity AS BIGINT)), 0) AS q1,
                       nullif(abs(CAST(sls_price AS BIGINT)), 0) AS p1
                FROM crm_sales_details
            ) a
        ) b
    ) c
),
silver_demographics AS (
    SELECT CASE WHEN upper(substr(CID, 1, 3)) = 'NAS' THEN substr(CID, 4) ELSE CID END AS cid,
           CASE WHEN BDATE > DATE '2025-01-01' THEN NULL ELSE BDATE END AS birth_dt,
           CASE upper(trim(GEN, ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS gen,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_cust_az12
),
silver_locations AS (
    SELECT replace(CID, '-', '') AS cid,
           CASE WHEN CNTRY IS NULL OR trim(CNTRY, ' ') = '' THEN 'n/a'
                WHEN upper(trim(CNTRY, ' ')) IN ('US', 'USA') THEN 'United States'
                WHEN upper(trim(CNTRY, ' ')) = 'DE' THEN 'Germany'
                ELSE trim(CNTRY, ' ') END AS country,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_loc_a101
),
silver_categories AS (
    SELECT trim(ID, ' ') AS id, trim(CAT, ' ') AS cat, replace(trim(SUBCAT, ' '), '-', ' ') AS subcat,
           trim(MAINTENANCE, ' ') AS maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_px_cat_g1v2
),
counts AS (
    SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS bronze_rows, (SELECT count(*) FROM silver_customers) AS silver_rows
    UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM silver_products)
    UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM silver_sales_corrected)
    UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM silver_demographics)
    UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM silver_locations)
    UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM silver_categories)
),
removed AS (
    SELECT 'crm_cust_info' AS table_name, count(*) FILTER (WHERE cst_id IS NULL) AS null_key_rows,
           count(cst_id) - count(DISTINCT cst_id) AS superseded_rows
    FROM crm_cust_info
)
SELECT c.table_name, c.bronze_rows, c.silver_rows,
       CAST(coalesce(r.null_key_rows, 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(r.superseded_rows, 0) AS BIGINT) AS superseded_rows,
       CAST(c.bronze_rows - c.silver_rows - coalesce(r.null_key_rows, 0) - coalesce(r.superseded_rows, 0) AS BIGINT) AS unexplained_rows
FROM counts c LEFT JOIN removed r USING (table_name)
