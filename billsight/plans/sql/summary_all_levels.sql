-- All five summary levels for June 2024, class DOM.
SELECT 1 AS level, a.Unit_Descr, CAST(NULL AS VARCHAR) AS Region_Descr, CAST(NULL AS VARCHAR) AS Zone_Descr, CAST(NULL AS VARCHAR) AS SubZone_Descr, CAST(NULL AS VARCHAR) AS Area_Descr,
  CAST(COUNT(*) AS BIGINT) AS Total_Records,
  CAST(COALESCE(SUM(b.Gas_Charges), 0) AS DECIMAL(38,2)) AS Total_Gas_Charges,
  COALESCE(CAST(SUM(b.Gas_Charges) AS DOUBLE) / NULLIF(COUNT(b.Gas_Charges), 0), 0) AS Avg_Gas_Charges,
  CAST(COALESCE(SUM(b.Total_Net_Bill), 0) AS DECIMAL(38,2)) AS Total_Net_Bill,
  COALESCE(CAST(SUM(b.Total_Net_Bill) AS DOUBLE) / NULLIF(COUNT(b.Total_Net_Bill), 0), 0) AS Avg_Net_Bill,
  CAST(COALESCE(SUM(b.Meter_Rent), 0) AS DECIMAL(38,2)) AS Total_Meter_Rent,
  CAST(COALESCE(SUM(b.GST), 0) AS DECIMAL(38,2)) AS Total_GST,
  CAST(COALESCE(SUM(b.Arrears), 0) AS DECIMAL(38,2)) AS Total_Arrears,
  CAST(COALESCE(SUM(b.Last_Payment), 0) AS DECIMAL(38,2)) AS Total_Last_Payments,
  CAST(COALESCE(SUM(b.Total_SCM), 0) AS DECIMAL(38,3)) AS Total_SCM_Consumed,
  COALESCE(CAST(SUM(b.Total_SCM) AS DOUBLE) / NULLIF(COUNT(b.Total_SCM), 0), 0) AS Avg_SCM_Per_Account,
  CAST(COALESCE(SUM(b.Total_MMBTU), 0) AS DECIMAL(38,3)) AS Total_MMBTU_Consumed,
  COALESCE(CAST(SUM(b.Total_MMBTU) AS DOUBLE) / NULLIF(COUNT(b.Total_MMBTU), 0), 0) AS Avg_MMBTU_Per_Account
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406' AND b.Cust_Cl_Cd = 'DOM'
GROUP BY a.Unit_Descr
UNION ALL
SELECT 2 AS level, a.Unit_Descr, a.Region_Descr, CAST(NULL AS VARCHAR) AS Zone_Descr, CAST(NULL AS VARCHAR) AS SubZone_Descr, CAST(NULL AS VARCHAR) AS Area_Descr,
  CAST(COUNT(*) AS BIGINT) AS Total_Records,
  CAST(COALESCE(SUM(b.Gas_Charges), 0) AS DECIMAL(38,2)) AS Total_Gas_Charges,
  COALESCE(CAST(SUM(b.Gas_Charges) AS DOUBLE) / NULLIF(COUNT(b.Gas_Charges), 0), 0) AS Avg_Gas_Charges,
  CAST(COALESCE(SUM(b.Total_Net_Bill), 0) AS DECIMAL(38,2)) AS Total_Net_Bill,
  COALESCE(CAST(SUM(b.Total_Net_Bill) AS DOUBLE) / NULLIF(COUNT(b.Total_Net_Bill), 0), 0) AS Avg_Net_Bill,
  CAST(COALESCE(SUM(b.Meter_Rent), 0) AS DECIMAL(38,2)) AS Total_Meter_Rent,
  CAST(COALESCE(SUM(b.GST), 0) AS DECIMAL(38,2)) AS Total_GST,
  CAST(COALESCE(SUM(b.Arrears), 0) AS DECIMAL(38,2)) AS Total_Arrears,
  CAST(COALESCE(SUM(b.Last_Payment), 0) AS DECIMAL(38,2)) AS Total_Last_Payments,
  CAST(COALESCE(SUM(b.Total_SCM), 0) AS DECIMAL(38,3)) AS Total_SCM_Consumed,
  COALESCE(CAST(SUM(b.Total_SCM) AS DOUBLE) / NULLIF(COUNT(b.Total_SCM), 0), 0) AS Avg_SCM_Per_Account,
  CAST(COALESCE(SUM(b.Total_MMBTU), 0) AS DECIMAL(38,3)) AS Total_MMBTU_Consumed,
  COALESCE(CAST(SUM(b.Total_MMBTU) AS DOUBLE) / NULLIF(COUNT(b.Total_MMBTU), 0), 0) AS Avg_MMBTU_Per_Account
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406' AND b.Cust_Cl_Cd = 'DOM'
GROUP BY a.Unit_Descr, a.Region_Descr
UNION ALL
SELECT 3 AS level, a.Unit_Descr, a.Region_Descr, a.Zone_Descr, CAST(NULL AS VARCHAR) AS SubZone_Descr, CAST(NULL AS VARCHAR) AS Area_Descr,
  CAST(COUNT(*) AS BIGINT) AS Total_Records,
  CAST(COALESCE(SUM(b.Gas_Charges), 0) AS DECIMAL(38,2)) AS Total_Gas_Charges,
  COALESCE(CAST(SUM(b.Gas_Charges) AS DOUBLE) / NULLIF(COUNT(b.Gas_Charges), 0), 0) AS Avg_Gas_Charges,
  CAST(COALESCE(SUM(b.Total_Net_Bill), 0) AS DECIMAL(38,2)) AS Total_Net_Bill,
  COALESCE(CAST(SUM(b.Total_Net_Bill) AS DOUBLE) / NULLIF(COUNT(b.Total_Net_Bill), 0), 0) AS Avg_Net_Bill,
  CAST(COALESCE(SUM(b.Meter_Rent), 0) AS DECIMAL(38,2)) AS Total_Meter_Rent,
  CAST(COALESCE(SUM(b.GST), 0) AS DECIMAL(38,2)) AS Total_GST,
  CAST(COALESCE(SUM(b.Arrears), 0) AS DECIMAL(38,2)) AS Total_Arrears,
  CAST(COALESCE(SUM(b.Last_Payment), 0) AS DECIMAL(38,2)) AS Total_Last_Payments,
  CAST(COALESCE(SUM(b.Total_SCM), 0) AS DECIMAL(38,3)) AS Total_SCM_Consumed,
  COALESCE(CAST(SUM(b.Total_SCM) AS DOUBLE) / NULLIF(COUNT(b.Total_SCM), 0), 0) AS Avg_SCM_Per_Account,
  CAST(COALESCE(SUM(b.Total_MMBTU), 0) AS DECIMAL(38,3)) AS Total_MMBTU_Consumed,
  COALESCE(CAST(SUM(b.Total_MMBTU) AS DOUBLE) / NULLIF(COUNT(b.Total_MMBTU), 0), 0) AS Avg_MMBTU_Per_Account
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406' AND b.Cust_Cl_Cd = 'DOM'
GROUP BY a.Unit_Descr, a.Region_Descr, a.Zone_Descr
UNION ALL
SELECT 4 AS level, a.Unit_Descr, a.Region_Descr, a.Zone_Descr, a.SubZone_Descr, CAST(NULL AS VARCHAR) AS Area_Descr,
  CAST(COUNT(*) AS BIGINT) AS Total_Records,
  CAST(COALESCE(SUM(b.Gas_Charges), 0) AS DECIMAL(38,2)) AS Total_Gas_Charges,
  COALESCE(CAST(SUM(b.Gas_Charges) AS DOUBLE) / NULLIF(COUNT(b.Gas_Charges), 0), 0) AS Avg_Gas_Charges,
  CAST(COALESCE(SUM(b.Total_Net_Bill), 0) AS DECIMAL(38,2)) AS Total_Net_Bill,
  COALESCE(CAST(SUM(b.Total_Net_Bill) AS DOUBLE) / NULLIF(COUNT(b.Total_Net_Bill), 0), 0) AS Avg_Net_Bill,
  CAST(COALESCE(SUM(b.Meter_Rent), 0) AS DECIMAL(38,2)) AS Total_Meter_Rent,
  CAST(COALESCE(SUM(b.GST), 0) AS DECIMAL(38,2)) AS Total_GST,
  CAST(COALESCE(SUM(b.Arrears), 0) AS DECIMAL(38,2)) AS Total_Arrears,
  CAST(COALESCE(SUM(b.Last_Payment), 0) AS DECIMAL(38,2)) AS Total_Last_Payments,
  CAST(COALESCE(SUM(b.Total_SCM), 0) AS DECIMAL(38,3)) AS Total_SCM_Consumed,
  COALESCE(CAST(SUM(b.Total_SCM) AS DOUBLE) / NULLIF(COUNT(b.Total_SCM), 0), 0) AS Avg_SCM_Per_Account,
  CAST(COALESCE(SUM(b.Total_MMBTU), 0) AS DECIMAL(38,3)) AS Total_MMBTU_Consumed,
  COALESCE(CAST(SUM(b.Total_MMBTU) AS DOUBLE) / NULLIF(COUNT(b.Total_MMBTU), 0), 0) AS Avg_MMBTU_Per_Account
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406' AND b.Cust_Cl_Cd = 'DOM'
GROUP BY a.Unit_Descr, a.Region_Descr, a.Zone_Descr, a.SubZone_Descr
UNION ALL
SELECT 5 AS level, a.Unit_Descr, a.Region_Descr, a.Zone_Descr, a.SubZone_Descr, a.Area_Descr,
  CAST(COUNT(*) AS BIGINT) AS Total_Records,
  CAST(COALESCE(SUM(b.Gas_Charges), 0) AS DECIMAL(38,2)) AS Total_Gas_Charges,
  COALESCE(CAST(SUM(b.Gas_Charges) AS DOUBLE) / NULLIF(COUNT(b.Gas_Charges), 0), 0) AS Avg_Gas_Charges,
  CAST(COALESCE(SUM(b.Total_Net_Bill), 0) AS DECIMAL(38,2)) AS Total_Net_Bill,
  COALESCE(CAST(SUM(b.Total_Net_Bill) AS DOUBLE) / NULLIF(COUNT(b.Total_Net_Bill), 0), 0) AS Avg_Net_Bill,
  CAST(COALESCE(SUM(b.Meter_Rent), 0) AS DECIMAL(38,2)) AS Total_Meter_Rent,
  CAST(COALESCE(SUM(b.GST), 0) AS DECIMAL(38,2)) AS Total_GST,
  CAST(COALESCE(SUM(b.Arrears), 0) AS DECIMAL(38,2)) AS Total_Arrears,
  CAST(COALESCE(SUM(b.Last_Payment), 0) AS DECIMAL(38,2)) AS Total_Last_Payments,
  CAST(COALESCE(SUM(b.Total_SCM), 0) AS DECIMAL(38,3)) AS Total_SCM_Consumed,
  COALESCE(CAST(SUM(b.Total_SCM) AS DOUBLE) / NULLIF(COUNT(b.Total_SCM), 0), 0) AS Avg_SCM_Per_Account,
  CAST(COALESCE(SUM(b.Total_MMBTU), 0) AS DECIMAL(38,3)) AS Total_MMBTU_Consumed,
  COALESCE(CAST(SUM(b.Total_MMBTU) AS DOUBLE) / NULLIF(COUNT(b.Total_MMBTU), 0), 0) AS Avg_MMBTU_Per_Account
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406' AND b.Cust_Cl_Cd = 'DOM'
GROUP BY a.Unit_Descr, a.Region_Descr, a.Zone_Descr, a.SubZone_Descr, a.Area_Descr
