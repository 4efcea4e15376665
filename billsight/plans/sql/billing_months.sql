-- Billing months of the report form, newest first.
SELECT DISTINCT Billing_Month FROM gas_bills
WHERE Billing_Month IS NOT NULL AND Billing_Month <> ''
ORDER BY Billing_Month DESC
LIMIT 100
