SELECT objectid, location, xcoord, ycoord, issue_date, issue_time, issuing_agency_code, issuing_agency_name, issuing_agency_short, violation_code, violation_process_desc, plate_state, accident_indicator, disposition_code, disposition_type, disposition_date, fine_amount, total_paid, penalty_1, penalty_2, penalty_3, penalty_4, penalty_5, rp_mult_owner_no, body_style, latitude, longitude, mar_id, gis_last_mod_dttm, source_file, line_no FROM ticket_rows
