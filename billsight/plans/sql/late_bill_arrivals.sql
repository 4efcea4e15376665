-- Distinct bills per valid billing month by days from month end to extract.
WITH b AS (
  SELECT DISTINCT bill_id, Billing_Month, extracted_at
  FROM gas_bills
  WHERE regexp_full_match(COALESCE(Billing_Month, ''), '[0-9]{4}(0[1-9]|1[0-2])')),
d AS (
  SELECT Billing_Month,
    date_diff('day', last_day(strptime(Billing_Month || '01', '%Y%m%d')::DATE), CAST(extracted_at AS DATE)) AS days
  FROM b)
SELECT Billing_Month,
  CASE WHEN days < 0 THEN 'before_month_end' WHEN days <= 5 THEN '0-5' WHEN days <= 30 THEN '6-30'
       WHEN days <= 90 THEN '31-90' WHEN days <= 200 THEN '91-200' ELSE 'over_200' END AS lateness,
  CAST(COUNT(*) AS BIGINT) AS bills
FROM d
GROUP BY ALL
