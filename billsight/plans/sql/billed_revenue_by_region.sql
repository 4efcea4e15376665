-- Current bills summed by month and the region of their area's last entered activity.
WITH current_bills AS (
  SELECT * FROM gas_bills WHERE regexp_full_match(Billing_Month, '[0-9]{4}(0[1-9]|1[0-2])')
  QUALIFY row_number() OVER (PARTITION BY Consumer_No, Billing_Month ORDER BY extracted_at DESC NULLS LAST, bill_id DESC) = 1),
regions AS (
  SELECT nullif(ltrim(trim(Area_Cd, ' '), '0'), '') AS place, Region_Cd FROM field_activities WHERE Region_Cd <> ''
  QUALIFY row_number() OVER (PARTITION BY place ORDER BY Entered_At DESC NULLS LAST, activity_id DESC) = 1),
totals AS (
  SELECT Billing_Month, Region_Cd, count(*) AS bills, coalesce(sum(Gas_Charges), 0) AS gas_charges, coalesce(sum(Total_Net_Bill), 0) AS net_bill,
         coalesce(sum(Last_Payment), 0) AS last_payment, coalesce(sum(Total_SCM), 0) AS total_scm
  FROM current_bills LEFT JOIN regions ON nullif(ltrim(trim(AREA, ' '), '0'), '') = place GROUP BY ALL)
SELECT t.*, y.gas_charges AS gas_charges_year_before
FROM totals t LEFT JOIN totals y
  ON y.Region_Cd IS NOT DISTINCT FROM t.Region_Cd AND CAST(y.Billing_Month AS INT) + 100 = CAST(t.Billing_Month AS INT)
