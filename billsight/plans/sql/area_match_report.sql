-- Area codes found in activities, bills or both, with row counts.
SELECT COALESCE(x.area_code, y.area_code) AS area_code,
  CAST(COALESCE(x.n, 0) AS BIGINT) AS activity_rows, CAST(COALESCE(y.n, 0) AS BIGINT) AS bill_rows,
  CASE WHEN x.n IS NOT NULL AND y.n IS NOT NULL THEN 'both' WHEN x.n IS NOT NULL THEN 'activities_only' ELSE 'bills_only' END AS status
FROM (SELECT Area_Cd AS area_code, COUNT(*) AS n FROM field_activities WHERE Area_Cd IS NOT NULL GROUP BY Area_Cd) x
FULL OUTER JOIN (SELECT AREA AS area_code, COUNT(*) AS n FROM gas_bills WHERE AREA IS NOT NULL GROUP BY AREA) y
  ON x.area_code = y.area_code
