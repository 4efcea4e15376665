-- Region-level summary of June 2024, class DOM, as report text.
SELECT COALESCE(NULLIF(Unit_Descr, ''), 'N/A') AS Unit_Descr, COALESCE(NULLIF(Region_Descr, ''), 'N/A') AS Region_Descr,
  format('{:,.0f}', CAST(Total_Records AS DOUBLE)) AS Total_Records,
  'Rs. ' || format('{:,.2f}', CAST(Total_Gas_Charges AS DOUBLE)) AS Total_Gas_Charges,
  'Rs. ' || format('{:,.2f}', CAST(Avg_Gas_Charges AS DOUBLE)) AS Avg_Gas_Charges,
  'Rs. ' || format('{:,.2f}', CAST(Total_Net_Bill AS DOUBLE)) AS Total_Net_Bill,
  'Rs. ' || format('{:,.2f}', CAST(Avg_Net_Bill AS DOUBLE)) AS Avg_Net_Bill,
  'Rs. ' || format('{:,.2f}', CAST(Total_Meter_Rent AS DOUBLE)) AS Total_Meter_Rent,
  'Rs. ' || format('{:,.2f}', CAST(Total_GST AS DOUBLE)) AS Total_GST,
  'Rs. ' || format('{:,.2f}', CAST(Total_Arrears AS DOUBLE)) AS Total_Arrears,
  'Rs. ' || format('{:,.2f}', CAST(Total_Last_Payments AS DOUBLE)) AS Total_Last_Payments,
  format('{:,.0f}', CAST(Total_SCM_Consumed AS DOUBLE)) AS Total_SCM_Consumed,
  format('{:,.2f}', CAST(Avg_SCM_Per_Account AS DOUBLE)) AS Avg_SCM_Per_Account,
  format('{:,.2f}', CAST(Total_MMBTU_Consumed AS DOUBLE)) AS Total_MMBTU_Consumed,
  format('{:,.2f}', CAST(Avg_MMBTU_Per_Account AS DOUBLE)) AS Avg_MMBTU_Per_Account
FROM (SELECT a.Unit_Descr, a.Region_Descr, CAST(NULL AS VARCHAR) AS Zone_Descr, CAST(NULL AS VARCHAR) AS SubZone_Descr, CAST(NULL AS VARCHAR) AS Area_Descr,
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
ORDER BY a.Unit_Descr NULLS FIRST, a.Region_Descr NULLS FIRST) s
