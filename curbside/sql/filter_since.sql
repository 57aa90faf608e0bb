SELECT ticket_id, issue_date FROM violations WHERE issue_date >= DATE '2024-10-01'
