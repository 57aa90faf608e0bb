WITH speeding AS (
  SELECT * FROM violations
  WHERE lower(strip_accents(violation_desc)) LIKE '%speed%'
    AND lower(strip_accents(violation_desc)) LIKE '%mph%'
    AND lower(strip_accents(violation_desc)) NOT LIKE '%up to ten mph%'
    AND lower(strip_accents(violation_desc)) NOT LIKE '%10 mph%'
), per_desc AS (
  SELECT CAST(year(issue_date) AS INTEGER) AS year,
         CAST(month(issue_date) AS INTEGER) AS month,
         lower(strip_accents(violation_desc)) AS desc_key,
         min(violation_desc) AS spelling,
         sum(CAST(fine_amount AS DECIMAL(18, 6))) AS fines
  FROM speeding
  GROUP BY 1, 2, 3
)
SELECT year, month,
       CAST(sum(fines) AS DOUBLE) AS total_fines,
       string_agg(spelling, '; ' ORDER BY desc_key) AS violation_types
FROM per_desc
GROUP BY year, month
ORDER BY year NULLS FIRST, month NULLS FIRST
