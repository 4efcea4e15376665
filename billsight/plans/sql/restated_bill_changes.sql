-- Versions of every restated bill in extract order, with changes from the previous version.
WITH v AS (
  SELECT DISTINCT Consumer_No, Billing_Month, bill_id, extracted_at, Gas_Charges, Total_Net_Bill
  FROM gas_bills WHERE Billing_Month IS NOT NULL),
r AS (
  SELECT * FROM v
  WHERE (Consumer_No, Billing_Month) IN (
    SELECT Consumer_No, Billing_Month FROM v GROUP BY ALL HAVING COUNT(DISTINCT bill_id) > 1))
SELECT Consumer_No, Billing_Month,
  CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, bill_id, extracted_at,
  Gas_Charges, Gas_Charges - LAG(Gas_Charges) OVER w AS gas_change,
  Total_Net_Bill, Total_Net_Bill - LAG(Total_Net_Bill) OVER w AS net_change
FROM r
WINDOW w AS (PARTITION BY Consumer_No, Billing_Month ORDER BY extracted_at, bill_id)
