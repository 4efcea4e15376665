-- Subzones of zone Z1021 with bills in June 2024.
SELECT DISTINCT a.SubZone_Cd, a.SubZone_Descr
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406' AND a.Zone_Cd = 'Z1021'
  AND a.SubZone_Cd IS NOT NULL AND a.SubZone_Cd <> '' AND a.SubZone_Descr IS NOT NULL AND a.SubZone_Descr <> ''
ORDER BY a.SubZone_Descr, a.SubZone_Cd
LIMIT 100
