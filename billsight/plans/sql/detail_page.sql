-- Page 3 of 100 pairs of the June 2024, S10211 detail report.
SELECT CAST(row_number AS BIGINT) AS row_number, activity_id, bill_id
FROM (SELECT ROW_NUMBER() OVER (ORDER BY a.activity_id, b.bill_id) AS row_number, a.activity_id, b.bill_id
FROM field_activities a
JOIN gas_bills b ON a.Area_Cd = b.AREA
WHERE b.Billing_Month = '202406' AND a.SubZone_Cd = 'S10211') n
WHERE row_number BETWEEN 201 AND 300
