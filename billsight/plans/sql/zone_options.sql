-- Zones of region R102 with bills in June 2024.
SELECT DISTINCT a.Zone_Cd, a.Zone_Descr
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406' AND a.Region_Cd = 'R102'
  AND a.Zone_Cd IS NOT NULL AND a.Zone_Cd <> '' AND a.Zone_Descr IS NOT NULL AND a.Zone_Descr <> ''
ORDER BY a.Zone_Descr, a.Zone_Cd
LIMIT 100
