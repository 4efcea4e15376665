-- Rows of the billing extract failing each data check.
SELECT 'month_missing' AS "check", CAST(COUNT(*) FILTER (WHERE Billing_Month IS NULL OR Billing_Month = '') AS BIGINT) AS row_count FROM gas_bills
UNION ALL SELECT 'month_malformed', CAST(COUNT(*) FILTER (WHERE Billing_Month IS NOT NULL AND Billing_Month <> '' AND NOT regexp_full_match(COALESCE(Billing_Month, ''), '[0-9]{4}(0[1-9]|1[0-2])')) AS BIGINT) FROM gas_bills
UNION ALL SELECT 'area_missing', CAST(COUNT(*) FILTER (WHERE AREA IS NULL OR AREA = '') AS BIGINT) FROM gas_bills
UNION ALL SELECT 'class_missing', CAST(COUNT(*) FILTER (WHERE Cust_Cl_Cd IS NULL OR Cust_Cl_Cd = '') AS BIGINT) FROM gas_bills
UNION ALL SELECT 'repeated_row', CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM gas_bills) d) AS BIGINT) FROM gas_bills
UNION ALL SELECT 'restated', CAST(COALESCE(SUM(n) FILTER (WHERE ids > 1), 0) AS BIGINT)
  FROM (SELECT COUNT(*) AS n, COUNT(DISTINCT bill_id) AS ids FROM gas_bills GROUP BY Consumer_No, Billing_Month) k
