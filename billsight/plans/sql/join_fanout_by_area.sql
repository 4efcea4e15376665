-- Per area: activity rows, bill rows of June 2024, and their pairs.
SELECT x.area_code, x.activity_rows, y.bill_rows, x.activity_rows * y.bill_rows AS pair_rows
FROM (SELECT Area_Cd AS area_code, CAST(COUNT(*) AS BIGINT) AS activity_rows FROM field_activities WHERE Area_Cd IS NOT NULL GROUP BY Area_Cd) x
JOIN (SELECT AREA AS area_code, CAST(COUNT(*) AS BIGINT) AS bill_rows FROM gas_bills WHERE Billing_Month = '202406' AND AREA IS NOT NULL GROUP BY AREA) y
  ON x.area_code = y.area_code
