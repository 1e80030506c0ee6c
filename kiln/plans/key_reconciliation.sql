-- key_reconciliation: reference statement of the query's result (DuckDB dialect).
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
crm AS (SELECT DISTINCT cst_key AS k FROM silver_customers WHERE cst_key IS NOT NULL),
erp AS (
    SELECT 'demographics' AS source, cid AS k, count(*) AS n FROM silver_demographics WHERE cid IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'locations', cid, count(*) FROM silver_locations WHERE cid IS NOT NULL GROUP BY 2
)
SELECT s.source,
       (SELECT count(*) FROM crm) AS crm_keys,
       (SELECT count(*) FROM erp e WHERE e.source = s.source) AS erp_ids,
       (SELECT count(*) FROM crm WHERE k IN (SELECT k FROM erp e WHERE e.source = s.source)) AS matched,
       (SELECT count(*) FROM crm WHERE k NOT IN (SELECT k FROM erp e WHERE e.source = s.source)) AS crm_only,
       (SELECT count(*) FROM erp e WHERE e.source = s.source AND e.k NOT IN (SELECT k FROM crm)) AS erp_only,
       (SELECT count(*) FROM erp e WHERE e.source = s.source AND e.n > 1) AS repeated_ids
FROM (VALUES ('demographics'), ('locations')) s(source)
