-- Every geographic path with bills, for every billing month.
SELECT DISTINCT b.Billing_Month, a.Unit_Cd, a.Unit_Descr, a.Region_Cd, a.Region_Descr, a.Zone_Cd, a.Zone_Descr, a.SubZone_Cd, a.SubZone_Descr, a.Area_Cd, a.Area_Descr
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month IS NOT NULL AND b.Billing_Month <> ''
