-- Number of detail rows a search for 'leak' keeps.
SELECT CAST(COUNT(*) AS BIGINT) AS search_total
FROM (SELECT a.activity_id, b.bill_id,
  COALESCE(CAST(a.Account_ID AS VARCHAR), '') AS Account_ID,
  COALESCE(CAST(a.Unit_Descr AS VARCHAR), '') AS Unit,
  COALESCE(CAST(a.Region_Descr AS VARCHAR), '') AS Region,
  COALESCE(CAST(a.Zone_Descr AS VARCHAR), '') AS Zone,
  COALESCE(CAST(a.SubZone_Descr AS VARCHAR), '') AS Sub_Zone,
  COALESCE(CAST(a.Area_Descr AS VARCHAR), '') AS Area,
  COALESCE(CAST(a.Activity_Type AS VARCHAR), '') AS Activity_Type,
  COALESCE(CAST(a.FA_Status AS VARCHAR), '') AS Status,
  COALESCE(strftime(a.Activity_Date, '%Y-%m-%d'), '') AS Date,
  COALESCE(CAST(a.Description AS VARCHAR), '') AS Description,
  COALESCE(CAST(b.Billing_Month AS VARCHAR), '') AS Billing_Month,
  COALESCE(CAST(b.Cust_Cl_Cd AS VARCHAR), '') AS Customer_Class,
  CASE WHEN b.Gas_Charges IS NOT NULL AND b.Gas_Charges <> 0 THEN CAST(b.Gas_Charges AS VARCHAR) ELSE '' END AS Gas_Charges,
  CASE WHEN b.Meter_Rent IS NOT NULL AND b.Meter_Rent <> 0 THEN CAST(b.Meter_Rent AS VARCHAR) ELSE '' END AS Meter_Rent,
  CASE WHEN b.GST IS NOT NULL AND b.GST <> 0 THEN CAST(b.GST AS VARCHAR) ELSE '' END AS GST,
  CASE WHEN b.Total_SCM IS NOT NULL AND b.Total_SCM <> 0 THEN CAST(b.Total_SCM AS VARCHAR) ELSE '' END AS Total_SCM,
  CASE WHEN b.Total_MMBTU IS NOT NULL AND b.Total_MMBTU <> 0 THEN CAST(b.Total_MMBTU AS VARCHAR) ELSE '' END AS Total_MMBTU,
  CASE WHEN b.Less_Prov_Bills IS NOT NULL AND b.Less_Prov_Bills <> 0 THEN CAST(b.Less_Prov_Bills AS VARCHAR) ELSE '' END AS Less_Prov_Bills,
  CASE WHEN b.Arrears IS NOT NULL AND b.Arrears <> 0 THEN CAST(b.Arrears AS VARCHAR) ELSE '' END AS Arrears,
  CASE WHEN b.Total_Cur_Bill IS NOT NULL AND b.Total_Cur_Bill <> 0 THEN CAST(b.Total_Cur_Bill AS VARCHAR) ELSE '' END AS Total_Current_Bill,
  CASE WHEN b.Total_Net_Bill IS NOT NULL AND b.Total_Net_Bill <> 0 THEN CAST(b.Total_Net_Bill AS VARCHAR) ELSE '' END AS Total_Net_Bill,
  CASE WHEN b.LPS_Charged IS NOT NULL AND b.LPS_Charged <> 0 THEN CAST(b.LPS_Charged AS VARCHAR) ELSE '' END AS LPS_Charged,
  CASE WHEN b.LPS IS NOT NULL AND b.LPS <> 0 THEN CAST(b.LPS AS VARCHAR) ELSE '' END AS LPS,
  CASE WHEN b.Debit_Dr IS NOT NULL AND b.Debit_Dr <> 0 THEN CAST(b.Debit_Dr AS VARCHAR) ELSE '' END AS Debit_Dr,
  CASE WHEN b.Credit_Cr IS NOT NULL AND b.Credit_Cr <> 0 THEN CAST(b.Credit_Cr AS VARCHAR) ELSE '' END AS Credit_Cr,
  CASE WHEN b.Last_Payment IS NOT NULL AND b.Last_Payment <> 0 THEN CAST(b.Last_Payment AS VARCHAR) ELSE '' END AS Last_Payment,
  CASE WHEN b.Misc_Adj IS NOT NULL AND b.Misc_Adj <> 0 THEN CAST(b.Misc_Adj AS VARCHAR) ELSE '' END AS Misc_Adj,
  CASE WHEN b.Others_Adj IS NOT NULL AND b.Others_Adj <> 0 THEN CAST(b.Others_Adj AS VARCHAR) ELSE '' END AS Others_Adj,
  CASE WHEN b.Other_Amt IS NOT NULL AND b.Other_Amt <> 0 THEN CAST(b.Other_Amt AS VARCHAR) ELSE '' END AS Other_Amt,
  CASE WHEN b.Other_CM IS NOT NULL AND b.Other_CM <> 0 THEN CAST(b.Other_CM AS VARCHAR) ELSE '' END AS Other_CM,
  CASE WHEN b.Other_MMBTU IS NOT NULL AND b.Other_MMBTU <> 0 THEN CAST(b.Other_MMBTU AS VARCHAR) ELSE '' END AS Other_MMBTU,
  CASE WHEN b.Op_Bal IS NOT NULL AND b.Op_Bal <> 0 THEN CAST(b.Op_Bal AS VARCHAR) ELSE '' END AS Opening_Balance,
  CASE WHEN b.Cl_Bal IS NOT NULL AND b.Cl_Bal <> 0 THEN CAST(b.Cl_Bal AS VARCHAR) ELSE '' END AS Closing_Balance,
  CASE WHEN b.WoglamtCM IS NOT NULL AND b.WoglamtCM <> 0 THEN CAST(b.WoglamtCM AS VARCHAR) ELSE '' END AS Woglamt_CM,
  CASE WHEN b.WoglamtMMBTU IS NOT NULL AND b.WoglamtMMBTU <> 0 THEN CAST(b.WoglamtMMBTU AS VARCHAR) ELSE '' END AS Woglamt_MMBTU,
  CASE WHEN b.NP_Fixed_Charges IS NOT NULL AND b.NP_Fixed_Charges <> 0 THEN CAST(b.NP_Fixed_Charges AS VARCHAR) ELSE '' END AS NP_Fixed_Charges,
  CASE WHEN b.P_Fixed_Charges IS NOT NULL AND b.P_Fixed_Charges <> 0 THEN CAST(b.P_Fixed_Charges AS VARCHAR) ELSE '' END AS P_Fixed_Charges,
  CASE WHEN b.Levy_Charges IS NOT NULL AND b.Levy_Charges <> 0 THEN CAST(b.Levy_Charges AS VARCHAR) ELSE '' END AS Levy_Charges,
  CASE WHEN b.Levy_Adj IS NOT NULL AND b.Levy_Adj <> 0 THEN CAST(b.Levy_Adj AS VARCHAR) ELSE '' END AS Levy_Adj,
  CASE WHEN b.NP_Fix_Adj IS NOT NULL AND b.NP_Fix_Adj <> 0 THEN CAST(b.NP_Fix_Adj AS VARCHAR) ELSE '' END AS NP_Fix_Adj,
  CASE WHEN b.P_Fix_Adj IS NOT NULL AND b.P_Fix_Adj <> 0 THEN CAST(b.P_Fix_Adj AS VARCHAR) ELSE '' END AS P_Fix_Adj
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406' AND a.SubZone_Cd = 'S10211') d
WHERE contains(upper(Account_ID), upper('leak')) OR contains(upper(Unit), upper('leak')) OR contains(upper(Region), upper('leak')) OR contains(upper(Zone), upper('leak')) OR contains(upper(Sub_Zone), upper('leak')) OR contains(upper(Area), upper('leak')) OR contains(upper(Activity_Type), upper('leak')) OR contains(upper(Status), upper('leak')) OR contains(upper(Date), upper('leak')) OR contains(upper(Description), upper('leak')) OR contains(upper(Billing_Month), upper('leak')) OR contains(upper(Customer_Class), upper('leak')) OR contains(upper(Gas_Charges), upper('leak')) OR contains(upper(Meter_Rent), upper('leak')) OR contains(upper(GST), upper('leak')) OR contains(upper(Total_SCM), upper('leak')) OR contains(upper(Total_MMBTU), upper('leak')) OR contains(upper(Less_Prov_Bills), upper('leak')) OR contains(upper(Arrears), upper('leak')) OR contains(upper(Total_Current_Bill), upper('leak')) OR contains(upper(Total_Net_Bill), upper('leak')) OR contains(upper(LPS_Charged), upper('leak')) OR contains(upper(LPS), upper('leak')) OR contains(upper(Debit_Dr), upper('leak')) OR contains(upper(Credit_Cr), upper('leak')) OR contains(upper(Last_Payment), upper('leak')) OR contains(upper(Misc_Adj), upper('leak')) OR contains(upper(Others_Adj), upper('leak')) OR contains(upper(Other_Amt), upper('leak')) OR contains(upper(Other_CM), upper('leak')) OR contains(upper(Other_MMBTU), upper('leak')) OR contains(upper(Opening_Balance), upper('leak')) OR contains(upper(Closing_Balance), upper('leak')) OR contains(upper(Woglamt_CM), upper('leak')) OR contains(upper(Woglamt_MMBTU), upper('leak')) OR contains(upper(NP_Fixed_Charges), upper('leak')) OR contains(upper(P_Fixed_Charges), upper('leak')) OR contains(upper(Levy_Charges), upper('leak')) OR contains(upper(Levy_Adj), upper('leak')) OR contains(upper(NP_Fix_Adj), upper('leak')) OR contains(upper(P_Fix_Adj), upper('leak'))
