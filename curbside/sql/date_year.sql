SELECT ticket_id, CAST(year(issue_date) AS INTEGER) AS year FROM violations
