-- Page figures for page 2 with a requested size of 7, which becomes 50.
WITH t AS (SELECT CAST(COUNT(*) AS BIGINT) AS total
  FROM field_activities a
  JOIN gas_bills b ON a.Area_Cd = b.AREA
  WHERE b.Billing_Month = '202406' AND a.SubZone_Cd = 'S10211')
SELECT total AS total_records, CAST(50 AS INTEGER) AS per_page, CAST(2 AS INTEGER) AS page,
  CAST(greatest(1, ceil(total / 50.0)) AS BIGINT) AS total_pages,
  CAST(51 AS BIGINT) AS first_record, CAST(least(100, total) AS BIGINT) AS last_record
FROM t
