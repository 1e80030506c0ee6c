-- category_rollup: reference statement of the query's result (DuckDB dialect).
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
dim_customers AS (
    SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST, firstname ASC NULLS FIRST, lastname ASC NULLS FIRST, marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birth_date ASC NULLS FIRST, country ASC NULLS FIRST, create_date ASC NULLS FIRST) AS BIGINT) AS customer_key, *
    FROM (
        SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS firstname,
               c.cst_lastname AS lastname, c.cst_marital_status AS marital_status,
               coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender,
               coalesce(strftime(d.birth_dt, '%Y-%m-%d'), 'n/a') AS birth_date,
               l.country AS country, c.cst_create_date AS create_date
        FROM silver_customers c
        LEFT JOIN silver_demographics d ON c.cst_key = d.cid
        LEFT JOIN silver_locations l ON c.cst_key = l.cid
    ) j
),
dim_products AS (
    SELECT CAST(row_number() OVER (ORDER BY product_id ASC NULLS FIRST, category_id ASC NULLS FIRST, product_number ASC NULLS FIRST, product_name ASC NULLS FIRST, cost ASC NULLS FIRST, line ASC NULLS FIRST, category ASC NULLS FIRST, sub_category ASC NULLS FIRST, maintenance ASC NULLS FIRST, start_dt ASC NULLS FIRST, end_dt ASC NULLS FIRST) AS BIGINT) AS product_key, *
    FROM (
        SELECT p.prd_id AS product_id, p.cat_id AS category_id, p.prd_key AS product_number,
               p.prd_nm AS product_name, p.prd_cost AS cost, p.prd_line AS line,
               coalesce(c.cat, 'n/a') AS category, coalesce(c.subcat, 'n/a') AS sub_category,
               coalesce(c.maintenance, 'n/a') AS maintenance, p.prd_start_dt AS start_dt, p.prd_end_dt AS end_dt
        FROM silver_products p
        LEFT JOIN silver_categories c ON p.cat_id = c.id
    ) j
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
fact_sales_star AS (
    SELECT l.sls_ord_num AS order_number,
           (SELECT min(product_key) FROM dim_products d WHERE d.product_id = l.chosen_id) AS product_key,
           (SELECT min(customer_key) FROM dim_customers d WHERE d.customer_id = l.sls_cust_id) AS customer_key,
           l.sls_order_dt AS order_date, l.sls_ship_dt AS shipping_date, l.sls_due_dt AS due_date,
           l.sls_sales AS sales_amount, l.sls_quantity AS quantity, l.sls_price AS price
    FROM linked_versions l
)
SELECT d.category, d.sub_category, d.product_number,
       CAST(grouping(d.category) + grouping(d.sub_category) + grouping(d.product_number) AS INTEGER) AS level,
       CAST(sum(f.sales_amount) AS BIGINT) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units, count(*) AS lines
FROM fact_sales_star f LEFT JOIN dim_products d ON f.product_key = d.product_key
GROUP BY ROLLUP (d.category, d.sub_category, d.product_number)
