-- Option lists of the report form for June 2024.
WITH levels AS (
SELECT DISTINCT 'unit' AS list, a.Unit_Cd AS value, a.Unit_Descr AS label, CAST(NULL AS VARCHAR) AS parent_code
  FROM field_activities a WHERE a.Area_Cd IN (SELECT AREA FROM gas_bills WHERE Billing_Month = '202406' AND AREA IS NOT NULL)
    AND a.Unit_Cd IS NOT NULL AND a.Unit_Cd <> '' AND a.Unit_Descr IS NOT NULL AND a.Unit_Descr <> ''
  UNION ALL
  SELECT DISTINCT 'region' AS list, a.Region_Cd AS value, a.Region_Descr AS label, a.Unit_Cd AS parent_code
  FROM field_activities a WHERE a.Area_Cd IN (SELECT AREA FROM gas_bills WHERE Billing_Month = '202406' AND AREA IS NOT NULL)
    AND a.Region_Cd IS NOT NULL AND a.Region_Cd <> '' AND a.Region_Descr IS NOT NULL AND a.Region_Descr <> ''
  UNION ALL
  SELECT DISTINCT 'zone' AS list, a.Zone_Cd AS value, a.Zone_Descr AS label, a.Region_Cd AS parent_code
  FROM field_activities a WHERE a.Area_Cd IN (SELECT AREA FROM gas_bills WHERE Billing_Month = '202406' AND AREA IS NOT NULL)
    AND a.Zone_Cd IS NOT NULL AND a.Zone_Cd <> '' AND a.Zone_Descr IS NOT NULL AND a.Zone_Descr <> ''
  UNION ALL
  SELECT DISTINCT 'subzone' AS list, a.SubZone_Cd AS value, a.SubZone_Descr AS label, a.Zone_Cd AS parent_code
  FROM field_activities a WHERE a.Area_Cd IN (SELECT AREA FROM gas_bills WHERE Billing_Month = '202406' AND AREA IS NOT NULL)
    AND a.SubZone_Cd IS NOT NULL AND a.SubZone_Cd <> '' AND a.SubZone_Descr IS NOT NULL AND a.SubZone_Descr <> ''
  UNION ALL
  SELECT DISTINCT 'area' AS list, a.Area_Cd AS value, a.Area_Descr AS label, a.SubZone_Cd AS parent_code
  FROM field_activities a WHERE a.Area_Cd IN (SELECT AREA FROM gas_bills WHERE Billing_Month = '202406' AND AREA IS NOT NULL)
    AND a.Area_Cd IS NOT NULL AND a.Area_Cd <> '' AND a.Area_Descr IS NOT NULL AND a.Area_Descr <> ''),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY list, parent_code ORDER BY label, value) AS rk FROM levels)
SELECT 'month' AS list, Billing_Month AS value, CAST(NULL AS VARCHAR) AS label, CAST(NULL AS VARCHAR) AS parent_code
FROM (SELECT DISTINCT Billing_Month FROM gas_bills WHERE Billing_Month IS NOT NULL AND Billing_Month <> '' ORDER BY Billing_Month DESC LIMIT 100) m
UNION ALL
SELECT 'class', Cust_Cl_Cd, NULL, NULL
FROM (SELECT DISTINCT Cust_Cl_Cd FROM gas_bills WHERE Cust_Cl_Cd IS NOT NULL AND Cust_Cl_Cd <> '' ORDER BY Cust_Cl_Cd LIMIT 100) c
UNION ALL
SELECT list, value, label, parent_code FROM ranked WHERE rk <= 100
