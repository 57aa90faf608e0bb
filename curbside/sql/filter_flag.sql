SELECT ticket_id, issue_date FROM violations WHERE accident
