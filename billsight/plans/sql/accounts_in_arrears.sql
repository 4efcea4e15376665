-- Consumers whose latest current bill has arrears; the run ends at the last bill without.
WITH current_bills AS (
  SELECT * FROM gas_bills WHERE regexp_full_match(Billing_Month, '[0-9]{4}(0[1-9]|1[0-2])')
  QUALIFY row_number() OVER (PARTITION BY Consumer_No, Billing_Month ORDER BY extracted_at DESC NULLS LAST, bill_id DESC) = 1),
run AS (
  SELECT * FROM current_bills b WHERE Arrears > 0 AND NOT EXISTS (
    SELECT 1 FROM current_bills o WHERE o.Consumer_No = b.Consumer_No AND o.Billing_Month > b.Billing_Month AND coalesce(o.Arrears, 0) <= 0)),
debtors AS (
  SELECT Consumer_No, min(Billing_Month) AS first_month, max(Billing_Month) AS latest_month,
         count(*) AS months_in_arrears, arg_max(Arrears, Billing_Month) AS arrears
  FROM run GROUP BY Consumer_No)
SELECT d.*, (SELECT max(Activity_Date) FROM field_activities a
             WHERE Activity_Type = 'DISCONNECTION' AND replace(Account_ID, '-', '') = d.Consumer_No
               AND Activity_Date >= strptime(d.first_month || '01', '%Y%m%d')) AS last_disconnection
FROM debtors d
