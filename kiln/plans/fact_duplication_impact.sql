-- fact_duplication_impact: reference statement of the query's result (DuckDB dialect).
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
silver_customers AS (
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
fact AS (
    SELECT s.sls_prd_key, s.sls_sales FROM silver_sales_literal s LEFT JOIN silver_products p ON s.sls_prd_key = p.prd_key
)
SELECT s.sls_prd_key AS product_number, s.sales_lines, f.fact_rows,
       (SELECT count(*) FROM silver_products p WHERE p.prd_key = s.sls_prd_key) AS versions,
       CAST(coalesce(f.fact_sales, 0) - coalesce(s.silver_sales, 0) AS BIGINT) AS extra_sales
FROM (SELECT sls_prd_key, count(*) AS sales_lines, sum(sls_sales) AS silver_sales FROM silver_sales_literal GROUP BY 1) s
JOIN (SELECT sls_prd_key, count(*) AS fact_rows, sum(sls_sales) AS fact_sales FROM fact GROUP BY 1) f
  ON s.sls_prd_key IS NOT DISTINCT FROM f.sls_prd_key
WHERE f.fact_rows > s.sales_lines
