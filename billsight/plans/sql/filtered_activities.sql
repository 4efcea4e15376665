-- Closed activities of region R102 dated in 2024.
SELECT activity_id, Account_ID, Unit_Cd, Unit_Descr, Region_Cd, Region_Descr, Zone_Cd, Zone_Descr, SubZone_Cd, SubZone_Descr, Area_Cd, Area_Descr, Activity_Type, FA_Status, Activity_Date, Description, Entered_At
FROM field_activities
WHERE Region_Cd = 'R102' AND FA_Status = 'CLOSED'
  AND Activity_Date >= DATE '2024-01-01' AND Activity_Date <= DATE '2024-12-31'
