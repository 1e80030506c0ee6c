-- category_lookup_gaps: reference statement of the query's result (DuckDB dialect).
WITH silver_sales_corrected AS (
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
silver_categories AS (
    SELECT trim(ID, ' ') AS id, trim(CAT, ' ') AS cat, replace(trim(SUBCAT, ' '), '-', ' ') AS subcat,
           trim(MAINTENANCE, ' ') AS maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_px_cat_g1v2
),
numbered_sales AS (
    SELECT *, row_number() OVER () AS line_id FROM silver_sales_corrected
),
version_bounds AS (
    SELECT prd_key,
           arg_min(prd_id, (prd_start_dt IS NOT NULL, prd_start_dt, prd_id)) AS first_id,
           arg_max(prd_id, (prd_start_dt IS NOT NULL, prd_start_dt, prd_id)) AS last_id
    FROM silver_products WHERE prd_key IS NOT NULL GROUP BY prd_key
),
started AS (
    SELECT n.line_id, arg_max(p.prd_id, (p.prd_start_dt, p.prd_id)) AS started_id
    FROM numbered_sales n JOIN silver_products p
      ON n.sls_prd_key = p.prd_key AND p.prd_start_dt <= n.sls_order_dt
    GROUP BY n.line_id
),
sales_linked AS (
    SELECT n.*, c.cst_id AS customer_id,
           CASE WHEN b.prd_key IS NULL THEN NULL
                WHEN n.sls_order_dt IS NULL THEN b.last_id
                ELSE coalesce(st.started_id, b.first_id) END AS chosen_id
    FROM numbered_sales n
    LEFT JOIN silver_customers c ON n.sls_cust_id = c.cst_id
    LEFT JOIN version_bounds b ON n.sls_prd_key = b.prd_key
    LEFT JOIN started st ON n.line_id = st.line_id
),
linked_versions AS (
    SELECT l.*, v.prd_key AS chosen_key, v.cat_id AS chosen_cat_id, v.prd_cost AS chosen_cost, v.prd_line AS chosen_line
    FROM sales_linked l LEFT JOIN silver_products v ON l.chosen_id = v.prd_id
),
gap_ids AS (
    SELECT DISTINCT cat_id FROM silver_products
    WHERE cat_id IS NOT NULL AND cat_id NOT IN (SELECT id FROM silver_categories WHERE id IS NOT NULL)
)
SELECT g.cat_id,
       (SELECT count(*) FROM silver_products p WHERE p.cat_id = g.cat_id) AS versions,
       (SELECT count(DISTINCT prd_key) FROM silver_products p WHERE p.cat_id = g.cat_id) AS product_numbers,
       (SELECT count(*) FROM linked_versions l WHERE l.chosen_cat_id = g.cat_id) AS sales_lines
FROM gap_ids g
