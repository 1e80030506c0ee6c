-- code_domain_check: reference statement of the query's result (DuckDB dialect).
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
raw AS (
    SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS raw_value,
           CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS mapped_value FROM crm_cust_info
    UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, CASE upper(trim(prd_line, ' ')) WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'M' THEN 'Mountain' WHEN 'T' THEN 'Touring' ELSE 'n/a' END FROM crm_prd_info
    UNION ALL SELECT 'erp_cust_az12', 'GEN', GEN, CASE upper(trim(GEN, ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', 'CNTRY', CNTRY,
           CASE WHEN CNTRY IS NULL OR trim(CNTRY, ' ') = '' THEN 'n/a'
                WHEN upper(trim(CNTRY, ' ')) IN ('US', 'USA') THEN 'United States'
                WHEN upper(trim(CNTRY, ' ')) = 'DE' THEN 'Germany' ELSE trim(CNTRY, ' ') END FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', 'MAINTENANCE', MAINTENANCE, trim(MAINTENANCE, ' ') FROM erp_px_cat_g1v2
)
SELECT table_name, column_name, raw_value, count(*) AS rows, any_value(mapped_value) AS mapped_value,
       coalesce(any_value(mapped_value) = 'n/a' AND raw_value IS NOT NULL AND trim(raw_value, ' ') <> '', false) AS unmapped
FROM raw GROUP BY table_name, column_name, raw_value
