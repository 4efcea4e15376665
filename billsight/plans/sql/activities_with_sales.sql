-- Activities whose area has a DOM bill in June 2024.
SELECT a.activity_id, a.Account_ID, a.Unit_Cd, a.Unit_Descr, a.Region_Cd, a.Region_Descr, a.Zone_Cd, a.Zone_Descr, a.SubZone_Cd, a.SubZone_Descr, a.Area_Cd, a.Area_Descr, a.Activity_Type, a.FA_Status, a.Activity_Date, a.Description, a.Entered_At
FROM field_activities a
WHERE a.Area_Cd IN (SELECT AREA FROM gas_bills WHERE Billing_Month = '202406' AND Cust_Cl_Cd = 'DOM' AND AREA IS NOT NULL)
