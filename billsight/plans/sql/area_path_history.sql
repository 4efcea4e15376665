-- Runs of days on which an area's last activity names the same path.
WITH days AS (
  SELECT Area_Cd, Activity_Date AS d, Unit_Cd, Region_Cd, Zone_Cd, SubZone_Cd, [Unit_Cd, Region_Cd, Zone_Cd, SubZone_Cd] AS path
  FROM field_activities
  WHERE Unit_Cd <> '' AND Region_Cd <> '' AND Zone_Cd <> '' AND SubZone_Cd <> '' AND Area_Cd <> '' AND Activity_Date <> DATE '1900-01-01'
  QUALIFY row_number() OVER (PARTITION BY Area_Cd, Activity_Date ORDER BY activity_id DESC) = 1),
starts AS (SELECT * FROM days QUALIFY path IS DISTINCT FROM lag(path) OVER (PARTITION BY Area_Cd ORDER BY d))
SELECT Area_Cd, d AS valid_from, CAST(lead(d) OVER (PARTITION BY Area_Cd ORDER BY d) - 1 AS DATE) AS valid_to,
       Unit_Cd, Region_Cd, Zone_Cd, SubZone_Cd
FROM starts
