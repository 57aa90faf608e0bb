SELECT min(issuing_agency_name) AS issuing_agency_name, count(*) AS total_tickets
FROM violations
WHERE issue_date >= DATE '2024-10-01'
GROUP BY lower(strip_accents(issuing_agency_name))
ORDER BY total_tickets DESC
