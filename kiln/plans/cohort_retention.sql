-- cohort_retention: reference statement of the query's result (DuckDB dialect).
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
buying_lines AS (
    SELECT * FROM silver_sales_corrected
    WHERE sls_cust_id IN (SELECT cst_id FROM silver_customers)
),
customer_months AS (
    SELECT sls_cust_id AS customer_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS month_start,
           sum(sls_sales) AS rev
    FROM buying_lines WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2
),
cohorts AS (SELECT customer_id, min(month_start) AS cohort_month FROM customer_months GROUP BY 1)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month_start) AS INTEGER) AS month_offset,
       (SELECT count(*) FROM cohorts c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size,
       count(DISTINCT m.customer_id) AS active_customers,
       count(DISTINCT m.customer_id) / (SELECT count(*) FROM cohorts c2 WHERE c2.cohort_month = c.cohort_month) AS retention
FROM customer_months m JOIN cohorts c USING (customer_id)
GROUP BY 1, 2
