-- Page 2 of 25 pairs for June 2024, class DOM, subzone S10211, with totals.
WITH p AS (
  SELECT a.activity_id, b.bill_id
  FROM field_activities a
  JOIN gas_bills b ON a.Area_Cd = b.AREA
  WHERE b.Billing_Month = '202406' AND b.Cust_Cl_Cd = 'DOM' AND a.SubZone_Cd = 'S10211'),
n AS (SELECT ROW_NUMBER() OVER (ORDER BY activity_id, bill_id) AS row_number, activity_id, bill_id, COUNT(*) OVER () AS total FROM p)
SELECT CAST(row_number AS BIGINT) AS row_number, activity_id, bill_id, CAST(total AS BIGINT) AS total_records,
  CAST(greatest(1, ceil(total / 25.0)) AS BIGINT) AS total_pages
FROM n WHERE row_number BETWEEN 26 AND 50
