-- Area codes differing only by surrounding blanks or leading zeros, with rows on each side.
WITH a AS (SELECT Area_Cd AS area_code, COUNT(*) AS n FROM field_activities WHERE Area_Cd IS NOT NULL GROUP BY Area_Cd),
b AS (SELECT AREA AS area_code, COUNT(*) AS n FROM gas_bills WHERE AREA IS NOT NULL GROUP BY AREA),
codes AS (
  SELECT regexp_replace(regexp_replace(COALESCE(a.area_code, b.area_code), '^\s+|\s+$', '', 'g'), '^0+', '') AS area_key,
    COALESCE(a.area_code, b.area_code) AS area_code,
    CAST(COALESCE(a.n, 0) AS BIGINT) AS activity_rows, CAST(COALESCE(b.n, 0) AS BIGINT) AS bill_rows
  FROM a FULL OUTER JOIN b ON a.area_code = b.area_code)
SELECT area_key, area_code, activity_rows, bill_rows
FROM codes
WHERE area_key IN (SELECT area_key FROM codes GROUP BY area_key HAVING COUNT(*) > 1)
