SELECT year, month, issuing_agency_name, total_tickets
FROM (
  SELECT CAST(year(issue_date) AS INTEGER) AS year,
         CAST(month(issue_date) AS INTEGER) AS month,
         lower(strip_accents(issuing_agency_name)) AS agency_key,
         min(issuing_agency_name) AS issuing_agency_name,
         count(*) AS total_tickets
  FROM violations
  GROUP BY 1, 2, 3
)
ORDER BY year NULLS FIRST, month NULLS FIRST, agency_key NULLS FIRST
