SELECT ticket_id, issue_date, issue_time FROM violations
ORDER BY issue_date NULLS FIRST, issue_time NULLS FIRST, ticket_id
