-- Activities of the account of the earliest activity that has one.
SELECT activity_id, Account_ID, Unit_Cd, Unit_Descr, Region_Cd, Region_Descr, Zone_Cd, Zone_Descr, SubZone_Cd, SubZone_Descr, Area_Cd, Area_Descr, Activity_Type, FA_Status, Activity_Date, Description, Entered_At
FROM field_activities
WHERE Account_ID = (SELECT arg_min(Account_ID, activity_id) FROM field_activities WHERE Account_ID IS NOT NULL)
