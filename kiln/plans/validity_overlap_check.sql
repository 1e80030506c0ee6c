-- validity_overlap_check: reference statement of the query's result (DuckDB dialect).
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
SELECT a.prd_key AS product_number, a.prd_id AS prd_id_a, b.prd_id AS prd_id_b,
       a.cat_id AS cat_id_a, b.cat_id AS cat_id_b
FROM silver_products a JOIN silver_products b ON a.prd_key = b.prd_key AND a.prd_id < b.prd_id
WHERE (a.prd_end_dt IS NULL OR a.prd_start_dt < a.prd_end_dt)
  AND (b.prd_end_dt IS NULL OR b.prd_start_dt < b.prd_end_dt)
  AND (b.prd_end_dt IS NULL OR a.prd_start_dt < b.prd_end_dt)
  AND (a.prd_end_dt IS NULL OR b.prd_start_dt < a.prd_end_dt)
