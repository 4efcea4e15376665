-- Regions of unit U2 with bills in June 2024.
SELECT DISTINCT a.Region_Cd, a.Region_Descr
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406' AND a.Unit_Cd = 'U2'
  AND a.Region_Cd IS NOT NULL AND a.Region_Cd <> '' AND a.Region_Descr IS NOT NULL AND a.Region_Descr <> ''
ORDER BY a.Region_Descr, a.Region_Cd
LIMIT 100
