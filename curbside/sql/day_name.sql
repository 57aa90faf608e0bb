SELECT ticket_id, dayname(issue_date) AS day_of_week FROM violations
