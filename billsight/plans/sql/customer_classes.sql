-- Customer classes of the report form.
SELECT DISTINCT Cust_Cl_Cd FROM gas_bills
WHERE Cust_Cl_Cd IS NOT NULL AND Cust_Cl_Cd <> ''
ORDER BY Cust_Cl_Cd
LIMIT 100
