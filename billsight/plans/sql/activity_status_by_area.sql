-- Activities per label path, activity month, status and type; undated activities left out.
SELECT Unit_Descr, Region_Descr, Zone_Descr, SubZone_Descr, Area_Descr,
  strftime(Activity_Date, '%Y%m') AS Activity_Month, FA_Status, Activity_Type,
  CAST(COUNT(*) AS BIGINT) AS activities
FROM field_activities
WHERE Activity_Date IS NOT NULL
GROUP BY ALL
