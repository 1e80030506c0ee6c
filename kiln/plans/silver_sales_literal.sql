-- silver_sales_literal: reference statement of the query's result (DuckDB dialect).
WITH silver_sales_literal AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id,
           CASE WHEN TRY_CAST(trim(sls_order_dt, ' ') AS BIGINT) = 0 OR length(rtrim(sls_order_dt, ' ')) <> 8 THEN NULL ELSE CASE WHEN regexp_full_match(trim(sls_ship_dt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(sls_ship_dt, ' '), '%Y%m%d') AS DATE) END END AS sls_order_dt,
           CASE WHEN TRY_CAST(trim(sls_ship_dt, ' ') AS BIGINT) = 0 OR length(rtrim(sls_ship_dt, ' ')) <> 8 THEN NULL ELSE CASE WHEN regexp_full_match(trim(sls_ship_dt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(sls_ship_dt, ' '), '%Y%m%d') AS DATE) END END AS sls_ship_dt,
           CASE WHEN TRY_CAST(trim(sls_due_dt, ' ') AS BIGINT) = 0 OR length(rtrim(sls_due_dt, ' ')) <> 8 THEN NULL ELSE CASE WHEN regexp_full_match(trim(sls_ship_dt, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(sls_ship_dt, ' '), '%Y%m%d') AS DATE) END END AS sls_due_dt,
           CAST(CASE WHEN s0 IS NULL OR s0 < 0 OR s0 <> q0 * abs(p0) THEN q0 * abs(p0) ELSE s0 END AS INTEGER) AS sls_sales,
           CAST(CASE WHEN q0 IS NULL OR q0 < 0 OR q0 <> abs(s0) // nullif(abs(p0), 0)
                     THEN abs(s0) // nullif(abs(p0), 0) ELSE q0 END AS INTEGER) AS sls_quantity,
           CAST(CASE WHEN p0 IS NULL OR p0 < 0 OR p0 <> abs(s0) // nullif(q0, 0)
                     THEN abs(s0) // nullif(q0, 0) ELSE p0 END AS INTEGER) AS sls_price,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM (
        SELECT *, CAST(sls_sales AS BIGINT) AS s0, CAST(sls_quantity AS BIGINT) AS q0, CAST(sls_price AS BIGINT) AS p0
        FROM crm_sales_details
    ) raw
)
SELECT * FROM silver_sales_literal
