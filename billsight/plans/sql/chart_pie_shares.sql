-- Each label's percentage share of each plotted metric, June 2024 region chart.
WITH totals AS (
  SELECT COALESCE(a.Region_Descr, 'All') AS group_name,
    CAST(COUNT(*) AS DECIMAL(38,3)) AS Total_Records,
    CAST(COALESCE(SUM(b.Gas_Charges), 0) AS DECIMAL(38,3)) AS Total_Gas_Charges,
    CAST(COALESCE(SUM(b.Total_Net_Bill), 0) AS DECIMAL(38,3)) AS Total_Net_Bill,
    CAST(COALESCE(SUM(b.Total_SCM), 0) AS DECIMAL(38,3)) AS Total_SCM_Consumed
  FROM field_activities a
  JOIN gas_bills b ON a.Area_Cd = b.AREA
  WHERE b.Billing_Month = '202406'
  GROUP BY a.Region_Descr),
series AS (
  SELECT 'Total_Records' AS metric, group_name, Total_Records AS value FROM totals
  UNION ALL SELECT 'Total_Gas_Charges', group_name, Total_Gas_Charges FROM totals
  UNION ALL SELECT 'Total_Net_Bill', group_name, Total_Net_Bill FROM totals
  UNION ALL SELECT 'Total_SCM_Consumed', group_name, Total_SCM_Consumed FROM totals),
shares AS (
  SELECT metric, group_name,
    CASE WHEN MIN(value) OVER (PARTITION BY metric) >= 0 AND SUM(value) OVER (PARTITION BY metric) <> 0
         THEN 100.0 * CAST(value AS DOUBLE) / CAST(SUM(value) OVER (PARTITION BY metric) AS DOUBLE) END AS share
  FROM series)
SELECT metric, group_name, share, CASE WHEN share IS NOT NULL THEN format('{:,.1f}', share) || '%' END AS share_text
FROM shares
