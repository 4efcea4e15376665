-- Consumer accounts (hyphen after two digits removed; prospects left out) with activity in a month but no bill then.
WITH a AS (
  SELECT regexp_replace(Account_ID, '^([0-9]{2})-([0-9]{8})$', '\1\2') AS Consumer_No,
         strftime(Activity_Date, '%Y%m') AS Activity_Month
  FROM field_activities),
k AS (
  SELECT Consumer_No, Activity_Month, CAST(COUNT(*) AS BIGINT) AS activities
  FROM a
  WHERE regexp_full_match(Consumer_No, '[0-9]{10}') AND Activity_Month IS NOT NULL
  GROUP BY ALL)
SELECT k.Consumer_No, k.Activity_Month, k.activities
FROM k
WHERE NOT EXISTS (
  SELECT 1 FROM gas_bills b WHERE b.Consumer_No = k.Consumer_No AND b.Billing_Month = k.Activity_Month)
