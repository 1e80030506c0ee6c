-- profile_differences: reference statement of the query's result (DuckDB dialect).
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
paired AS (
    SELECT * FROM (SELECT *, row_number() OVER () AS rid FROM silver_sales_literal) l
    JOIN (SELECT sls_order_dt AS c_order, sls_ship_dt AS c_ship, sls_due_dt AS c_due, sls_sales AS c_sales,
                 sls_quantity AS c_qty, sls_price AS c_price, row_number() OVER () AS rid FROM silver_sales_corrected) c USING (rid)
)
SELECT column_name, differing, literal_nulls, corrected_nulls, rows FROM (
    SELECT 'sls_order_dt' AS column_name, count(*) FILTER (WHERE sls_order_dt IS DISTINCT FROM c_order) AS differing,
           count(*) FILTER (WHERE sls_order_dt IS NULL) AS literal_nulls, count(*) FILTER (WHERE c_order IS NULL) AS corrected_nulls, count(*) AS rows FROM paired
    UNION ALL SELECT 'sls_ship_dt', count(*) FILTER (WHERE sls_ship_dt IS DISTINCT FROM c_ship), count(*) FILTER (WHERE sls_ship_dt IS NULL), count(*) FILTER (WHERE c_ship IS NULL), count(*) FROM paired
    UNION ALL SELECT 'sls_due_dt', count(*) FILTER (WHERE sls_due_dt IS DISTINCT FROM c_due), count(*) FILTER (WHERE sls_due_dt IS NULL), count(*) FILTER (WHERE c_due IS NULL), count(*) FROM paired
    UNION ALL SELECT 'sls_sales', count(*) FILTER (WHERE sls_sales IS DISTINCT FROM c_sales), count(*) FILTER (WHERE sls_sales IS NULL), count(*) FILTER (WHERE c_sales IS NULL), count(*) FROM paired
    UNION ALL SELECT 'sls_quantity', count(*) FILTER (WHERE sls_quantity IS DISTINCT FROM c_qty), count(*) FILTER (WHERE sls_quantity IS NULL), count(*) FILTER (WHERE c_qty IS NULL), count(*) FROM paired
    UNION ALL SELECT 'sls_price', count(*) FILTER (WHERE sls_price IS DISTINCT FROM c_price), count(*) FILTER (WHERE sls_price IS NULL), count(*) FILTER (WHERE c_price IS NULL), count(*) FROM paired
) u
