SELECT issuing_agency_code, violation_code, count(*) AS tickets,
       coalesce(CAST(sum(CAST(fine_amount AS DECIMAL(18, 6))) AS DOUBLE), 0) AS fines_issued,
       coalesce(CAST(sum(CAST(total_paid AS DECIMAL(18, 6))) AS DOUBLE), 0) AS fines_paid,
       coalesce(CAST(sum(CAST(fine_amount AS DECIMAL(18, 6))) AS DOUBLE), 0)
         / (SELECT CAST(sum(CAST(fine_amount AS DECIMAL(18, 6))) AS DOUBLE) FROM violations) AS share_of_fines
FROM violations
GROUP BY 1, 2
