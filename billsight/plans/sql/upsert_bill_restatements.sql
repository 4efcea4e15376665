-- Latest extract of each consumer and billing month.
SELECT l.bill_id, l.Consumer_No, l.AREA, l.Billing_Month, l.Cust_Cl_Cd, l.Gas_Charges, l.Meter_Rent, l.GST, l.Total_SCM, l.Total_MMBTU, l.Less_Prov_Bills, l.Arrears, l.Total_Cur_Bill, l.Total_Net_Bill, l.LPS_Charged, l.LPS, l.Debit_Dr, l.Credit_Cr, l.Last_Payment, l.Misc_Adj, l.Others_Adj, l.Other_Amt, l.Other_CM, l.Other_MMBTU, l.Op_Bal, l.Cl_Bal, l.WoglamtCM, l.WoglamtMMBTU, l.NP_Fixed_Charges, l.P_Fixed_Charges, l.Levy_Charges, l.Levy_Adj, l.NP_Fix_Adj, l.P_Fix_Adj, l.extracted_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY Consumer_No, Billing_Month ORDER BY extracted_at DESC, bill_id DESC) AS rn
      FROM gas_bills WHERE Billing_Month IS NOT NULL) l
WHERE rn = 1
