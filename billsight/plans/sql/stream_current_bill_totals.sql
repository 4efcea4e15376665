-- Totals per month and class over the current version of each bill.
SELECT Billing_Month, Cust_Cl_Cd, CAST(COUNT(*) AS BIGINT) AS bills,
  CAST(COALESCE(SUM(Gas_Charges), 0) AS DECIMAL(38,2)) AS gas_charges,
  CAST(COALESCE(SUM(Total_SCM), 0) AS DECIMAL(38,3)) AS total_scm
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY Consumer_No, Billing_Month ORDER BY extracted_at DESC, bill_id DESC) AS rn
      FROM gas_bills WHERE Billing_Month IS NOT NULL) l
WHERE rn = 1
GROUP BY Billing_Month, Cust_Cl_Cd
