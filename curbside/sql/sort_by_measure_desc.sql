SELECT location, count(*) AS total_tickets FROM violations GROUP BY 1 ORDER BY 2 DESC
