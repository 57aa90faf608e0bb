SELECT source_file, line_no, objectid AS ticket_id, violation_process_desc AS violation_desc, accident_indicator AS accident, gis_last_mod_dttm AS last_modified FROM ticket_rows
