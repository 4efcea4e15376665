-- Distinct accounts per unit among activities in areas billed in June 2024.
SELECT a.Unit_Descr, CAST(COUNT(DISTINCT a.Account_ID) AS BIGINT) AS Unique_Accounts
FROM field_activities a
WHERE a.Area_Cd IN (SELECT AREA FROM gas_bills WHERE Billing_Month = '202406' AND AREA IS NOT NULL)
GROUP BY a.Unit_Descr
