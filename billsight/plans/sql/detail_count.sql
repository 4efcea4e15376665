-- Pairs of June 2024, class DOM, region R102.
SELECT CAST(COUNT(*) AS BIGINT) AS total
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406' AND b.Cust_Cl_Cd = 'DOM' AND a.Region_Cd = 'R102'
