SELECT ticket_id, CAST(floor(issue_time / 3600) AS INTEGER) AS hour_of_day FROM violations
