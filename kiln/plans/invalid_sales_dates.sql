-- invalid_sales_dates: reference statement of the query's result (DuckDB dialect).
WITH labelled AS (
    SELECT column_name,
           CASE WHEN v IS NULL THEN 'null'
                WHEN trim(v, ' ') = '0' THEN 'zero'
                WHEN v LIKE ' %' OR v LIKE '% ' THEN 'padded'
                WHEN length(v) <> 8 THEN 'length'
                WHEN NOT regexp_full_match(v, '[0-9]{8}') OR try_strptime(v, '%Y%m%d') IS NULL THEN 'not_a_date'
                ELSE 'ok' END AS reason
    FROM (
        SELECT 'sls_order_dt' AS column_name, sls_order_dt AS v FROM crm_sales_details
        UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
        UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
    ) u
)
SELECT column_name, reason, count(*) AS rows FROM labelled GROUP BY ALL
