-- First submissions of each form, by officer and month.
WITH sent AS (
  SELECT *, regexp_replace(form.area_cd, '^\s+|\s+$', '', 'g') AS area, regexp_replace(form.activity_date, '^\s+|\s+$', '', 'g') AS day,
         min(entry_id) OVER token <> max(entry_id) OVER token AS again
  FROM activity_entries WINDOW token AS (PARTITION BY client_token)),
forms AS (
  SELECT *, CASE WHEN area <> '' AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(day AS DATE) END AS ok
  FROM sent QUALIFY row_number() OVER (PARTITION BY client_token ORDER BY submitted_at, entry_id) = 1)
SELECT submitted_by, strftime(submitted_at, '%Y%m') AS month, count(*) AS forms, count(ok) AS accepted, count(*) - count(ok) AS rejected,
       count(*) FILTER (again) AS resubmitted, median(date_diff('day', ok, CAST(submitted_at AS DATE))) AS median_delay_days
FROM forms GROUP BY ALL
