SELECT source_file, line_no, coalesce(upper(substr(accident_indicator, 1, 1)) IN ('Y', '1'), false) AS accident FROM ticket_rows
