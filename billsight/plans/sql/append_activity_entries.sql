-- Each accepted form once, conformed to the activity schema.
WITH t AS (SELECT entry_id, client_token, submitted_at, NULLIF(regexp_replace(form.unit_cd, '^\s+|\s+$', '', 'g'), '') AS unit_cd, NULLIF(regexp_replace(form.unit_descr, '^\s+|\s+$', '', 'g'), '') AS unit_descr, NULLIF(regexp_replace(form.region_cd, '^\s+|\s+$', '', 'g'), '') AS region_cd, NULLIF(regexp_replace(form.region_descr, '^\s+|\s+$', '', 'g'), '') AS region_descr, NULLIF(regexp_replace(form.zone_cd, '^\s+|\s+$', '', 'g'), '') AS zone_cd, NULLIF(regexp_replace(form.zone_descr, '^\s+|\s+$', '', 'g'), '') AS zone_descr, NULLIF(regexp_replace(form.subzone_cd, '^\s+|\s+$', '', 'g'), '') AS subzone_cd, NULLIF(regexp_replace(form.subzone_descr, '^\s+|\s+$', '', 'g'), '') AS subzone_descr, NULLIF(regexp_replace(form.area_cd, '^\s+|\s+$', '', 'g'), '') AS area_cd, NULLIF(regexp_replace(form.area_descr, '^\s+|\s+$', '', 'g'), '') AS area_descr, NULLIF(regexp_replace(form.account_id, '^\s+|\s+$', '', 'g'), '') AS account_id, NULLIF(regexp_replace(form.activity_type, '^\s+|\s+$', '', 'g'), '') AS activity_type, NULLIF(regexp_replace(form.fa_status, '^\s+|\s+$', '', 'g'), '') AS fa_status, NULLIF(regexp_replace(form.activity_date, '^\s+|\s+$', '', 'g'), '') AS activity_date, NULLIF(regexp_replace(form.description, '^\s+|\s+$', '', 'g'), '') AS description FROM activity_entries),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY client_token ORDER BY submitted_at, entry_id) AS rn FROM t)
SELECT entry_id AS activity_id, account_id AS Account_ID, unit_cd AS Unit_Cd, unit_descr AS Unit_Descr,
  region_cd AS Region_Cd, region_descr AS Region_Descr, zone_cd AS Zone_Cd, zone_descr AS Zone_Descr,
  subzone_cd AS SubZone_Cd, subzone_descr AS SubZone_Descr, area_cd AS Area_Cd, area_descr AS Area_Descr,
  upper(activity_type) AS Activity_Type, fa_status AS FA_Status, CAST(CASE WHEN regexp_full_match(activity_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(activity_date, '%Y-%m-%d') END AS DATE) AS Activity_Date,
  description AS Description, submitted_at AS Entered_At
FROM f
WHERE rn = 1 AND (CASE WHEN area_cd IS NULL THEN 'area_missing' WHEN activity_date IS NULL THEN 'date_missing' WHEN (CASE WHEN regexp_full_match(activity_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(activity_date, '%Y-%m-%d') END) IS NULL THEN 'date_invalid' END) IS NULL
