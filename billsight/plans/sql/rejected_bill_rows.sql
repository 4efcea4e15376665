-- Distinct billing-extract rows a load quarantines, with the first rule broken.
SELECT DISTINCT bill_id, Consumer_No, AREA, Billing_Month, Cust_Cl_Cd, Gas_Charges, Meter_Rent, GST, Total_SCM, Total_MMBTU, Less_Prov_Bills, Arrears, Total_Cur_Bill, Total_Net_Bill, LPS_Charged, LPS, Debit_Dr, Credit_Cr, Last_Payment, Misc_Adj, Others_Adj, Other_Amt, Other_CM, Other_MMBTU, Op_Bal, Cl_Bal, WoglamtCM, WoglamtMMBTU, NP_Fixed_Charges, P_Fixed_Charges, Levy_Charges, Levy_Adj, NP_Fix_Adj, P_Fix_Adj, extracted_at, CASE WHEN Billing_Month IS NULL OR Billing_Month = '' THEN 'month_missing' WHEN NOT regexp_full_match(COALESCE(Billing_Month, ''), '[0-9]{4}(0[1-9]|1[0-2])') THEN 'month_malformed' WHEN AREA IS NULL OR AREA = '' THEN 'area_missing' END AS reason
FROM gas_bills
WHERE (CASE WHEN Billing_Month IS NULL OR Billing_Month = '' THEN 'month_missing' WHEN NOT regexp_full_match(COALESCE(Billing_Month, ''), '[0-9]{4}(0[1-9]|1[0-2])') THEN 'month_malformed' WHEN AREA IS NULL OR AREA = '' THEN 'area_missing' END) IS NOT NULL
