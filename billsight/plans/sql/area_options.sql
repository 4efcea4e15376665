-- Areas of subzone S10211 with bills in June 2024.
SELECT DISTINCT a.Area_Cd, a.Area_Descr
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406' AND a.SubZone_Cd = 'S10211'
  AND a.Area_Cd IS NOT NULL AND a.Area_Cd <> '' AND a.Area_Descr IS NOT NULL AND a.Area_Descr <> ''
ORDER BY a.Area_Descr, a.Area_Cd
LIMIT 100
