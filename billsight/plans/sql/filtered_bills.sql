-- Bill rows of June 2024, class DOM.
SELECT bill_id, Consumer_No, AREA, Billing_Month, Cust_Cl_Cd, Gas_Charges, Meter_Rent, GST, Total_SCM, Total_MMBTU, Less_Prov_Bills, Arrears, Total_Cur_Bill, Total_Net_Bill, LPS_Charged, LPS, Debit_Dr, Credit_Cr, Last_Payment, Misc_Adj, Others_Adj, Other_Amt, Other_CM, Other_MMBTU, Op_Bal, Cl_Bal, WoglamtCM, WoglamtMMBTU, NP_Fixed_Charges, P_Fixed_Charges, Levy_Charges, Levy_Adj, NP_Fix_Adj, P_Fix_Adj, extracted_at
FROM gas_bills
WHERE Billing_Month = '202406' AND Cust_Cl_Cd = 'DOM'
