-- Exact distinct accounts at all five label levels among activities in areas billed in June 2024.
WITH q AS (
  SELECT * FROM field_activities
  WHERE Area_Cd IN (SELECT AREA FROM gas_bills WHERE Billing_Month = '202406' AND AREA IS NOT NULL))
SELECT 1 AS level, Unit_Descr, CAST(NULL AS VARCHAR) AS Region_Descr, CAST(NULL AS VARCHAR) AS Zone_Descr, CAST(NULL AS VARCHAR) AS SubZone_Descr, CAST(NULL AS VARCHAR) AS Area_Descr, CAST(COUNT(DISTINCT Account_ID) AS BIGINT) AS Unique_Accounts
FROM q GROUP BY Unit_Descr
UNION ALL
SELECT 2 AS level, Unit_Descr, Region_Descr, CAST(NULL AS VARCHAR) AS Zone_Descr, CAST(NULL AS VARCHAR) AS SubZone_Descr, CAST(NULL AS VARCHAR) AS Area_Descr, CAST(COUNT(DISTINCT Account_ID) AS BIGINT) AS Unique_Accounts
FROM q GROUP BY Unit_Descr, Region_Descr
UNION ALL
SELECT 3 AS level, Unit_Descr, Region_Descr, Zone_Descr, CAST(NULL AS VARCHAR) AS SubZone_Descr, CAST(NULL AS VARCHAR) AS Area_Descr, CAST(COUNT(DISTINCT Account_ID) AS BIGINT) AS Unique_Accounts
FROM q GROUP BY Unit_Descr, Region_Descr, Zone_Descr
UNION ALL
SELECT 4 AS level, Unit_Descr, Region_Descr, Zone_Descr, SubZone_Descr, CAST(NULL AS VARCHAR) AS Area_Descr, CAST(COUNT(DISTINCT Account_ID) AS BIGINT) AS Unique_Accounts
FROM q GROUP BY Unit_Descr, Region_Descr, Zone_Descr, SubZone_Descr
UNION ALL
SELECT 5 AS level, Unit_Descr, Region_Descr, Zone_Descr, SubZone_Descr, Area_Descr, CAST(COUNT(DISTINCT Account_ID) AS BIGINT) AS Unique_Accounts
FROM q GROUP BY Unit_Descr, Region_Descr, Zone_Descr, SubZone_Descr, Area_Descr
