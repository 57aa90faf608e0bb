SELECT objectid, issue_date, issue_time, accident_indicator, violation_process_desc, fine_amount, gis_last_mod_dttm, ward, source_file, line_no FROM (SELECT t.source_file, t.line_no, t.extra_fields, (CASE WHEN CASE WHEN list_contains(f.names, 'objectid') THEN t.objectid END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'objectid') THEN t.objectid END END) AS objectid, (CASE WHEN CASE WHEN list_contains(f.names, 'location') THEN t.location END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'location') THEN t.location END END) AS location, (CASE WHEN CASE WHEN list_contains(f.names, 'xcoord') THEN t.xcoord END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'xcoord') THEN t.xcoord END END) AS xcoord, (CASE WHEN CASE WHEN list_contains(f.names, 'ycoord') THEN t.ycoord END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'ycoord') THEN t.ycoord END END) AS ycoord, (CASE WHEN CASE WHEN list_contains(f.names, 'issue_date') THEN t.issue_date END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'issue_date') THEN t.issue_date END END) AS issue_date, (CASE WHEN CASE WHEN list_contains(f.names, 'issue_time') THEN t.issue_time END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'issue_time') THEN t.issue_time END END) AS issue_time, (CASE WHEN CASE WHEN list_contains(f.names, 'issuing_agency_code') THEN t.issuing_agency_code END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'issuing_agency_code') THEN t.issuing_agency_code END END) AS issuing_agency_code, (CASE WHEN CASE WHEN list_contains(f.names, 'issuing_agency_name') THEN t.issuing_agency_name END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'issuing_agency_name') THEN t.issuing_agency_name END END) AS issuing_agency_name, (CASE WHEN CASE WHEN list_contains(f.names, 'issuing_agency_short') THEN t.issuing_agency_short END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'issuing_agency_short') THEN t.issuing_agency_short END END) AS issuing_agency_short, (CASE WHEN CASE WHEN list_contains(f.names, 'violation_code') THEN t.violation_code END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'violation_code') THEN t.violation_code END END) AS violation_code, (CASE WHEN CASE WHEN list_contains(f.names, 'violation_process_desc') THEN t.violation_process_desc END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'violation_process_desc') THEN t.violation_process_desc END END) AS violation_process_desc, (CASE WHEN CASE WHEN list_contains(f.names, 'plate_state') THEN t.plate_state END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'plate_state') THEN t.plate_state END END) AS plate_state, (CASE WHEN CASE WHEN list_contains(f.names, 'accident_indicator') THEN t.accident_indicator END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'accident_indicator') THEN t.accident_indicator END END) AS accident_indicator, (CASE WHEN CASE WHEN list_contains(f.names, 'disposition_code') THEN t.disposition_code END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'disposition_code') THEN t.disposition_code END END) AS disposition_code, (CASE WHEN CASE WHEN list_contains(f.names, 'disposition_type') THEN t.disposition_type END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'disposition_type') THEN t.disposition_type END END) AS disposition_type, (CASE WHEN CASE WHEN list_contains(f.names, 'disposition_date') THEN t.disposition_date END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'disposition_date') THEN t.disposition_date END END) AS disposition_date, (CASE WHEN CASE WHEN list_contains(f.names, 'fine_amount') THEN t.fine_amount END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'fine_amount') THEN t.fine_amount END END) AS fine_amount, (CASE WHEN CASE WHEN list_contains(f.names, 'total_paid') THEN t.total_paid END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'total_paid') THEN t.total_paid END END) AS total_paid, (CASE WHEN CASE WHEN list_contains(f.names, 'penalty_1') THEN t.penalty_1 END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'penalty_1') THEN t.penalty_1 END END) AS penalty_1, (CASE WHEN CASE WHEN list_contains(f.names, 'penalty_2') THEN t.penalty_2 END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'penalty_2') THEN t.penalty_2 END END) AS penalty_2, (CASE WHEN CASE WHEN list_contains(f.names, 'penalty_3') THEN t.penalty_3 END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'penalty_3') THEN t.penalty_3 END END) AS penalty_3, (CASE WHEN CASE WHEN list_contains(f.names, 'penalty_4') THEN t.penalty_4 END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'penalty_4') THEN t.penalty_4 END END) AS penalty_4, (CASE WHEN CASE WHEN list_contains(f.names, 'penalty_5') THEN t.penalty_5 END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'penalty_5') THEN t.penalty_5 END END) AS penalty_5, (CASE WHEN CASE WHEN list_contains(f.names, 'rp_mult_owner_no') THEN t.rp_mult_owner_no END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'rp_mult_owner_no') THEN t.rp_mult_owner_no END END) AS rp_mult_owner_no, (CASE WHEN CASE WHEN list_contains(f.names, 'body_style') THEN t.body_style END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'body_style') THEN t.body_style END END) AS body_style, (CASE WHEN CASE WHEN list_contains(f.names, 'latitude') THEN t.latitude END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'latitude') THEN t.latitude END END) AS latitude, (CASE WHEN CASE WHEN list_contains(f.names, 'longitude') THEN t.longitude END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'longitude') THEN t.longitude END END) AS longitude, (CASE WHEN CASE WHEN list_contains(f.names, 'mar_id') THEN t.mar_id END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'mar_id') THEN t.mar_id END END) AS mar_id, (CASE WHEN CASE WHEN list_contains(f.names, 'gis_last_mod_dttm') THEN t.gis_last_mod_dttm END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'gis_last_mod_dttm') THEN t.gis_last_mod_dttm END END) AS gis_last_mod_dttm, (CASE WHEN CASE WHEN list_contains(f.names, 'ward') THEN t.ward END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'ward') THEN t.ward END END) AS ward FROM ticket_rows t JOIN (SELECT file_name, list_transform(string_split(header, ','), lambda f: replace(lower(f), ' ', '_')) AS names FROM source_files WHERE folder = 'Violations Data' AND suffix(file_name, '.csv') AND NOT contains(file_name, '/')) f ON t.source_file = f.file_name)
