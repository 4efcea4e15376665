-- Region totals per month over all bills, once the stream is drained.
SELECT b.Billing_Month, a.Unit_Descr, a.Region_Descr, CAST(COUNT(*) AS BIGINT) AS Total_Records,
  CAST(COALESCE(SUM(b.Gas_Charges), 0) AS DECIMAL(38,2)) AS Total_Gas_Charges, CAST(COALESCE(SUM(b.Total_Net_Bill), 0) AS DECIMAL(38,2)) AS Total_Net_Bill
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month IS NOT NULL AND b.Billing_Month <> ''
GROUP BY b.Billing_Month, a.Unit_Descr, a.Region_Descr
