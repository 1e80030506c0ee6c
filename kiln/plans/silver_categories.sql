-- silver_categories: reference statement of the query's result (DuckDB dialect).
WITH silver_categories AS (
    SELECT trim(ID, ' ') AS id, trim(CAT, ' ') AS cat, replace(trim(SUBCAT, ' '), '-', ' ') AS subcat,
           trim(MAINTENANCE, ' ') AS maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
    FROM erp_px_cat_g1v2
)
SELECT * FROM silver_categories
