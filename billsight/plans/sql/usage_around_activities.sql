-- The consumer's nearest metered months before and after each activity's month.
WITH current_bills AS (
  SELECT * FROM gas_bills WHERE regexp_full_match(Billing_Month, '[0-9]{4}(0[1-9]|1[0-2])')
  QUALIFY row_number() OVER (PARTITION BY Consumer_No, Billing_Month ORDER BY extracted_at DESC NULLS LAST, bill_id DESC) = 1),
used AS (SELECT * FROM current_bills WHERE Total_SCM IS NOT NULL),
pairs AS (
  SELECT a.rowid AS r, a.activity_id, a.Activity_Type, strftime(a.Activity_Date, '%Y%m') AS m, u.Billing_Month AS b, u.Total_SCM AS scm
  FROM (SELECT row_number() OVER () AS rowid, * FROM field_activities) a JOIN used u ON replace(a.Account_ID, '-', '') = u.Consumer_No),
ends AS (
  SELECT activity_id, Activity_Type, max(b) FILTER (b < m) AS month_before, arg_max(scm, b) FILTER (b < m) AS scm_before,
         min(b) FILTER (b > m) AS month_after, arg_min(scm, b) FILTER (b > m) AS scm_after
  FROM pairs GROUP BY r, activity_id, Activity_Type)
SELECT *, scm_after - scm_before AS scm_change FROM ends WHERE month_before IS NOT NULL AND month_after IS NOT NULL
