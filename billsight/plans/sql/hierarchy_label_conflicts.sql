-- Codes whose label or parent code is not unique.
SELECT * FROM (
SELECT 'unit' AS level, Unit_Cd AS code,
  CAST(COUNT(DISTINCT Unit_Descr) + MAX(CASE WHEN Unit_Descr IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS label_count,
  CAST(0 AS BIGINT) AS parent_count
FROM field_activities WHERE Unit_Cd IS NOT NULL GROUP BY Unit_Cd
UNION ALL
SELECT 'region' AS level, Region_Cd AS code,
  CAST(COUNT(DISTINCT Region_Descr) + MAX(CASE WHEN Region_Descr IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS label_count,
  CAST(COUNT(DISTINCT Unit_Cd) + MAX(CASE WHEN Unit_Cd IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS parent_count
FROM field_activities WHERE Region_Cd IS NOT NULL GROUP BY Region_Cd
UNION ALL
SELECT 'zone' AS level, Zone_Cd AS code,
  CAST(COUNT(DISTINCT Zone_Descr) + MAX(CASE WHEN Zone_Descr IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS label_count,
  CAST(COUNT(DISTINCT Region_Cd) + MAX(CASE WHEN Region_Cd IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS parent_count
FROM field_activities WHERE Zone_Cd IS NOT NULL GROUP BY Zone_Cd
UNION ALL
SELECT 'subzone' AS level, SubZone_Cd AS code,
  CAST(COUNT(DISTINCT SubZone_Descr) + MAX(CASE WHEN SubZone_Descr IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS label_count,
  CAST(COUNT(DISTINCT Zone_Cd) + MAX(CASE WHEN Zone_Cd IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS parent_count
FROM field_activities WHERE SubZone_Cd IS NOT NULL GROUP BY SubZone_Cd
UNION ALL
SELECT 'area' AS level, Area_Cd AS code,
  CAST(COUNT(DISTINCT Area_Descr) + MAX(CASE WHEN Area_Descr IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS label_count,
  CAST(COUNT(DISTINCT SubZone_Cd) + MAX(CASE WHEN SubZone_Cd IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS parent_count
FROM field_activities WHERE Area_Cd IS NOT NULL GROUP BY Area_Cd
) c
WHERE label_count > 1 OR parent_count > 1
