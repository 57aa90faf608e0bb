SELECT CAST(year(issue_date) AS INTEGER) AS year, CAST(month(issue_date) AS INTEGER) AS month,
       min(issuing_agency_name) AS issuing_agency_name, count(*) AS tickets,
       CAST(sum(CAST(fine_amount AS DECIMAL(18, 6))) AS DOUBLE) AS fines_issued,
       CAST(sum(CAST(total_paid AS DECIMAL(18, 6))) AS DOUBLE) AS fines_paid
FROM violations
WHERE lower(strip_accents(violation_desc)) LIKE '%speed%'
  AND lower(strip_accents(violation_desc)) LIKE '%mph%'
  AND lower(strip_accents(violation_desc)) NOT LIKE '%up to ten mph%'
  AND lower(strip_accents(violation_desc)) NOT LIKE '%10 mph%'
GROUP BY 1, 2, lower(strip_accents(issuing_agency_name))
