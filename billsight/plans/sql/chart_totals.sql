-- Nine chart totals for June 2024 by region label alone; a NULL label reads 'All'.
SELECT COALESCE(a.Region_Descr, 'All') AS group_name,
  CAST(COUNT(*) AS BIGINT) AS Total_Records,
  CAST(COALESCE(SUM(b.Gas_Charges), 0) AS DECIMAL(38,2)) AS Total_Gas_Charges,
  CAST(COALESCE(SUM(b.Total_Net_Bill), 0) AS DECIMAL(38,2)) AS Total_Net_Bill,
  CAST(COALESCE(SUM(b.Meter_Rent), 0) AS DECIMAL(38,2)) AS Total_Meter_Rent,
  CAST(COALESCE(SUM(b.GST), 0) AS DECIMAL(38,2)) AS Total_GST,
  CAST(COALESCE(SUM(b.Arrears), 0) AS DECIMAL(38,2)) AS Total_Arrears,
  CAST(COALESCE(SUM(b.Last_Payment), 0) AS DECIMAL(38,2)) AS Total_Last_Payments,
  CAST(COALESCE(SUM(b.Total_SCM), 0) AS DECIMAL(38,3)) AS Total_SCM_Consumed,
  CAST(COALESCE(SUM(b.Total_MMBTU), 0) AS DECIMAL(38,3)) AS Total_MMBTU_Consumed
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406'
GROUP BY a.Region_Descr
ORDER BY group_name
