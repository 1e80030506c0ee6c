-- silver_demographics: reference statement of the query's result (DuckDB dialect).
WITH silver_demographics AS (
    SELECT CASE WHEN upper(substr(CID, 1, 3)) = 'NAS' THEN substr(CID, 4) ELSE CID END AS cid,
           CASE WHEN BDATE > DATE '2025-01-01' THEN NULL ELSE BDATE END AS birth_dt,
           CASE upper(trim(GEN, ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS gen,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_cust_az12
)
SELECT * FROM silver_demographics
