SELECT ticket_id, CAST(year(issue_date) AS INTEGER) AS year, CAST(month(issue_date) AS INTEGER) AS month,
       CAST(floor(issue_time / 3600) AS INTEGER) AS hour_of_day, fine_amount - total_paid AS unpaid
FROM violations
