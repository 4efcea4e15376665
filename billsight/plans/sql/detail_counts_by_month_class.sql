-- Pair counts for every billing month and class, values as stored.
SELECT b.Billing_Month, b.Cust_Cl_Cd, CAST(COUNT(*) AS BIGINT) AS pair_count
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
GROUP BY b.Billing_Month, b.Cust_Cl_Cd
