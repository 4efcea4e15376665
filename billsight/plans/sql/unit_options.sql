-- Units with bills in June 2024.
SELECT DISTINCT a.Unit_Cd, a.Unit_Descr
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406'
  AND a.Unit_Cd IS NOT NULL AND a.Unit_Cd <> '' AND a.Unit_Descr IS NOT NULL AND a.Unit_Descr <> ''
ORDER BY a.Unit_Descr, a.Unit_Cd
LIMIT 100
