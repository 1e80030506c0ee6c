-- customer_360: reference statement of the query's result (DuckDB dialect).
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
buying_lines AS (
    SELECT * FROM silver_sales_corrected
    WHERE sls_cust_id IN (SELECT cst_id FROM silver_customers)
),
customer_behavior AS (
    SELECT sls_cust_id AS customer_id,
           count(DISTINCT sls_ord_num) AS orders,
           CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue,
           CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS units,
           min(sls_order_dt) AS first_order_date,
           max(sls_order_dt) AS last_order_date
    FROM buying_lines GROUP BY sls_cust_id
),
rfm_base AS (
    SELECT customer_id, CAST(DATE '2025-01-01' - last_order_date AS INTEGER) AS recency_days,
           orders AS frequency, revenue AS monetary
    FROM customer_behavior
),
rfm AS (
    SELECT customer_id, recency_days, frequency, monetary,
           CASE WHEN recency_days IS NULL THEN NULL ELSE CAST(ceil(5 * (
               SELECT count(*) FROM rfm_base x WHERE x.recency_days >= b.recency_days) * 1.0 /
               (SELECT count(recency_days) FROM rfm_base)) AS INTEGER) END AS r_score,
           CAST(ceil(5 * (SELECT count(*) FROM rfm_base x WHERE x.frequency <= b.frequency) * 1.0 / (SELECT count(*) FROM rfm_base)) AS INTEGER) AS f_score,
           CAST(ceil(5 * (SELECT count(*) FROM rfm_base x WHERE x.monetary <= b.monetary) * 1.0 / (SELECT count(*) FROM rfm_base)) AS INTEGER) AS m_score
    FROM rfm_base b
),
first_rows AS (
    SELECT * FROM dim_customers d
    WHERE customer_key = (SELECT min(customer_key) FROM dim_customers d2 WHERE d2.customer_id = d.customer_id)
)
SELECT f.customer_key, f.customer_id, f.customer_number, f.firstname, f.lastname, f.gender,
       f.marital_status, f.country, f.birth_date,
       coalesce(b.orders, 0) AS orders, coalesce(b.revenue, 0) AS revenue,
       b.first_order_date, b.last_order_date,
       CAST(r.r_score AS VARCHAR) || CAST(r.f_score AS VARCHAR) || CAST(r.m_score AS VARCHAR) AS rfm_code
FROM first_rows f LEFT JOIN customer_behavior b USING (customer_id) LEFT JOIN rfm r USING (customer_id)
