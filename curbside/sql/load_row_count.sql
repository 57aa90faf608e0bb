SELECT count(*) AS total_records FROM violations
