SELECT violation_code, plate_state, count(*) AS total_tickets FROM violations GROUP BY 1, 2
