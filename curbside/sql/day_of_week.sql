SELECT ticket_id, CAST(dayofweek(issue_date) + 1 AS INTEGER) AS day_num FROM violations
