WITH per_desc AS (
  SELECT issuing_agency_code, lower(strip_accents(violation_desc)) AS desc_key, min(violation_desc) AS spelling
  FROM violations GROUP BY 1, 2
)
SELECT issuing_agency_code, string_agg(spelling, '; ' ORDER BY desc_key) AS descriptions
FROM per_desc GROUP BY 1
