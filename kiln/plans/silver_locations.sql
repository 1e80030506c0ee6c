-- silver_locations: reference statement of the query's result (DuckDB dialect).
WITH silver_locations AS (
    SELECT replace(CID, '-', '') AS cid,
           CASE WHEN CNTRY IS NULL OR trim(CNTRY, ' ') = '' THEN 'n/a'
                WHEN upper(trim(CNTRY, ' ')) IN ('US', 'USA') THEN 'United States'
                WHEN upper(trim(CNTRY, ' ')) = 'DE' THEN 'Germany'
                ELSE trim(CNTRY, ' ') END AS country,
           TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_loc_a101
)
SELECT * FROM silver_locations
