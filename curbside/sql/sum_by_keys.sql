SELECT violation_code,
       CAST(sum(CAST(fine_amount AS DECIMAL(18, 6))) AS DOUBLE) AS total_fines,
       CAST(sum(CAST(total_paid AS DECIMAL(18, 6))) AS DOUBLE) AS total_paid
FROM violations GROUP BY 1
