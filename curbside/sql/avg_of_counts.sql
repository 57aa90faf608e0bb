SELECT issuing_agency_code, avg(n) AS avg_tickets, count(*) AS days
FROM (SELECT issuing_agency_code, issue_date, count(*) AS n FROM violations GROUP BY 1, 2)
GROUP BY 1
