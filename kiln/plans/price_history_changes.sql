-- price_history_changes: reference statement of the query's result (DuckDB dialect).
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
),
ordered AS (
    SELECT *, lag(prd_cost) OVER w AS prev_cost, lag(prd_id) OVER w AS prev_id
    FROM silver_products WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id)
)
SELECT prd_key AS product_number, prd_id, prd_start_dt AS start_dt, prev_cost, prd_cost AS cost,
       CAST(prd_cost - prev_cost AS INTEGER) AS cost_change,
       CASE WHEN prev_cost = 0 THEN NULL ELSE (prd_cost - prev_cost) / prev_cost END AS change_pct
FROM ordered WHERE prev_id IS NOT NULL
