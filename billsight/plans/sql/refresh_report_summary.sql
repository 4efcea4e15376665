-- The stored summary: current valid bills joined with every activity of their area.
WITH valid AS (
  SELECT DISTINCT * FROM gas_bills
  WHERE regexp_full_match(Billing_Month, '[0-9]{4}(0[1-9]|1[0-2])') AND AREA IS NOT NULL AND AREA <> ''),
bills AS (
  SELECT * FROM valid
  QUALIFY ROW_NUMBER() OVER (PARTITION BY Consumer_No, Billing_Month ORDER BY extracted_at DESC, bill_id DESC) = 1)
SELECT b.Billing_Month, b.Cust_Cl_Cd, a.Unit_Cd, a.Unit_Descr, a.Region_Cd, a.Region_Descr, a.Zone_Cd, a.Zone_Descr,
  a.SubZone_Cd, a.SubZone_Descr, a.Area_Cd, a.Area_Descr,
  COUNT(*) AS Total_Records,
  COALESCE(SUM(b.Gas_Charges), 0) AS Total_Gas_Charges,
  COALESCE(SUM(b.Total_Net_Bill), 0) AS Total_Net_Bill,
  COALESCE(SUM(b.Meter_Rent), 0) AS Total_Meter_Rent,
  COALESCE(SUM(b.GST), 0) AS Total_GST,
  COALESCE(SUM(b.Arrears), 0) AS Total_Arrears,
  COALESCE(SUM(b.Last_Payment), 0) AS Total_Last_Payments,
  COALESCE(SUM(b.Total_SCM), 0) AS Total_SCM_Consumed,
  COALESCE(SUM(b.Total_MMBTU), 0) AS Total_MMBTU_Consumed,
  COUNT(b.Gas_Charges) AS Gas_Charges_Values,
  COUNT(b.Total_Net_Bill) AS Total_Net_Bill_Values,
  COUNT(b.Total_SCM) AS Total_SCM_Values,
  COUNT(b.Total_MMBTU) AS Total_MMBTU_Values
FROM field_activities a JOIN bills b ON a.Area_Cd = b.AREA
GROUP BY ALL
