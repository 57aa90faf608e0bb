WITH c AS (SELECT source_file, line_no, (CASE WHEN regexp_full_match(objectid, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(round(TRY_CAST(trim(objectid) AS DOUBLE)) AS BIGINT) END) AS ticket_id, location, xcoord, ycoord, CAST((CASE WHEN regexp_full_match(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*') THEN TRY_CAST(regexp_extract(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 1) || '-' || lpad(regexp_extract(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 2), 2, '0') || '-' || lpad(regexp_extract(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 3), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) WHEN regexp_full_match(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*') THEN TRY_CAST(regexp_extract(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 1) || '-' || lpad(regexp_extract(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 2), 2, '0') || '-' || lpad(regexp_extract(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 3), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) WHEN regexp_full_match(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*') THEN TRY_CAST(regexp_extract(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 3) || '-' || lpad(regexp_extract(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 1), 2, '0') || '-' || lpad(regexp_extract(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 2), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) END) AS DATE) AS issue_date, (CASE WHEN regexp_full_match(substr(lpad(issue_time, CAST(greatest(length(issue_time), 4) AS INTEGER), '0'), 1, 2), '\s*[+-]?\d+\s*') AND regexp_full_match(substr(lpad(issue_time, CAST(greatest(length(issue_time), 4) AS INTEGER), '0'), 3), '\s*[+-]?\d+\s*') AND TRY_CAST(trim(substr(lpad(issue_time, CAST(greatest(length(issue_time), 4) AS INTEGER), '0'), 1, 2)) AS INTEGER) BETWEEN 0 AND 23 AND TRY_CAST(trim(substr(lpad(issue_time, CAST(greatest(length(issue_time), 4) AS INTEGER), '0'), 3)) AS INTEGER) BETWEEN 0 AND 59 THEN CAST(TRY_CAST(trim(substr(lpad(issue_time, CAST(greatest(length(issue_time), 4) AS INTEGER), '0'), 1, 2)) AS INTEGER) * 3600 + TRY_CAST(trim(substr(lpad(issue_time, CAST(greatest(length(issue_time), 4) AS INTEGER), '0'), 3)) AS INTEGER) * 60 AS INTEGER) END) AS issue_time, issuing_agency_code, issuing_agency_name, issuing_agency_short, violation_code, violation_process_desc AS violation_desc, plate_state, coalesce(upper(substr(accident_indicator, 1, 1)) IN ('Y', '1'), false) AS accident, disposition_code, disposition_type, CAST((CASE WHEN regexp_full_match(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*') THEN TRY_CAST(regexp_extract(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 1) || '-' || lpad(regexp_extract(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 2), 2, '0') || '-' || lpad(regexp_extract(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 3), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) WHEN regexp_full_match(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*') THEN TRY_CAST(regexp_extract(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 1) || '-' || lpad(regexp_extract(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 2), 2, '0') || '-' || lpad(regexp_extract(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 3), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) WHEN regexp_full_match(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*') THEN TRY_CAST(regexp_extract(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 3) || '-' || lpad(regexp_extract(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 1), 2, '0') || '-' || lpad(regexp_extract(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 2), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) END) AS DATE) AS disposition_date, (CASE WHEN regexp_full_match(fine_amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(fine_amount) AS DOUBLE)) THEN TRY_CAST(trim(fine_amount) AS DOUBLE) END) AS fine_amount, (CASE WHEN regexp_full_match(total_paid, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(total_paid) AS DOUBLE)) THEN TRY_CAST(trim(total_paid) AS DOUBLE) END) AS total_paid, (CASE WHEN regexp_full_match(penalty_1, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(penalty_1) AS DOUBLE)) THEN TRY_CAST(trim(penalty_1) AS DOUBLE) END) AS penalty_1, (CASE WHEN regexp_full_match(penalty_2, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(penalty_2) AS DOUBLE)) THEN TRY_CAST(trim(penalty_2) AS DOUBLE) END) AS penalty_2, (CASE WHEN regexp_full_match(penalty_3, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(penalty_3) AS DOUBLE)) THEN TRY_CAST(trim(penalty_3) AS DOUBLE) END) AS penalty_3, (CASE WHEN regexp_full_match(penalty_4, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(penalty_4) AS DOUBLE)) THEN TRY_CAST(trim(penalty_4) AS DOUBLE) END) AS penalty_4, (CASE WHEN regexp_full_match(penalty_5, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(penalty_5) AS DOUBLE)) THEN TRY_CAST(trim(penalty_5) AS DOUBLE) END) AS penalty_5, rp_mult_owner_no, body_style, (CASE WHEN regexp_full_match(latitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(latitude) AS DOUBLE)) THEN TRY_CAST(trim(latitude) AS DOUBLE) END) AS latitude, (CASE WHEN regexp_full_match(longitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(longitude) AS DOUBLE)) THEN TRY_CAST(trim(longitude) AS DOUBLE) END) AS longitude, mar_id, (CASE WHEN regexp_full_match(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*') THEN TRY_CAST(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 1) || '-' || lpad(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 2), 2, '0') || '-' || lpad(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 3), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) WHEN regexp_full_match(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*') THEN TRY_CAST(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 1) || '-' || lpad(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 2), 2, '0') || '-' || lpad(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 3), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) WHEN regexp_full_match(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*') THEN TRY_CAST(regexp_extract(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 3) || '-' || lpad(regexp_extract(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 1), 2, '0') || '-' || lpad(regexp_extract(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 2), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) END) AS last_modified FROM (SELECT * FROM (SELECT t.source_file, t.line_no, t.extra_fields, (CASE WHEN CASE WHEN list_contains(f.names, 'objectid') THEN t.objectid END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'objectid') THEN t.objectid END END) AS objectid, (CASE WHEN CASE WHEN list_contains(f.names, 'location') THEN t.location END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'location') THEN t.location END END) AS location, (CASE WHEN CASE WHEN list_contains(f.names, 'xcoord') THEN t.xcoord END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'xcoord') THEN t.xcoord END END) AS xcoord, (CASE WHEN CASE WHEN list_contains(f.names, 'ycoord') THEN t.ycoord END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'ycoord') THEN t.ycoord END END) AS ycoord, (CASE WHEN CASE WHEN list_contains(f.names, 'issue_date') THEN t.issue_date END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'issue_date') THEN t.issue_date END END) AS issue_date, (CASE WHEN CASE WHEN list_contains(f.names, 'issue_time') THEN t.issue_time END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'issue_time') THEN t.issue_time END END) AS issue_time, (CASE WHEN CASE WHEN list_contains(f.names, 'issuing_agency_code') THEN t.issuing_agency_code END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'issuing_agency_code') THEN t.issuing_agency_code END END) AS issuing_agency_code, (CASE WHEN CASE WHEN list_contains(f.names, 'issuing_agency_name') THEN t.issuing_agency_name END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'issuing_agency_name') THEN t.issuing_agency_name END END) AS issuing_agency_name, (CASE WHEN CASE WHEN list_contains(f.names, 'issuing_agency_short') THEN t.issuing_agency_short END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'issuing_agency_short') THEN t.issuing_agency_short END END) AS issuing_agency_short, (CASE WHEN CASE WHEN list_contains(f.names, 'violation_code') THEN t.violation_code END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'violation_code') THEN t.violation_code END END) AS violation_code, (CASE WHEN CASE WHEN list_contains(f.names, 'violation_process_desc') THEN t.violation_process_desc END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'violation_process_desc') THEN t.violation_process_desc END END) AS violation_process_desc, (CASE WHEN CASE WHEN list_contains(f.names, 'plate_state') THEN t.plate_state END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'plate_state') THEN t.plate_state END END) AS plate_state, (CASE WHEN CASE WHEN list_contains(f.names, 'accident_indicator') THEN t.accident_indicator END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'accident_indicator') THEN t.accident_indicator END END) AS accident_indicator, (CASE WHEN CASE WHEN list_contains(f.names, 'disposition_code') THEN t.disposition_code END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'disposition_code') THEN t.disposition_code END END) AS disposition_code, (CASE WHEN CASE WHEN list_contains(f.names, 'disposition_type') THEN t.disposition_type END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'disposition_type') THEN t.disposition_type END END) AS disposition_type, (CASE WHEN CASE WHEN list_contains(f.names, 'disposition_date') THEN t.disposition_date END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'disposition_date') THEN t.disposition_date END END) AS disposition_date, (CASE WHEN CASE WHEN list_contains(f.names, 'fine_amount') THEN t.fine_amount END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'fine_amount') THEN t.fine_amount END END) AS fine_amount, (CASE WHEN CASE WHEN list_contains(f.names, 'total_paid') THEN t.total_paid END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'total_paid') THEN t.total_paid END END) AS total_paid, (CASE WHEN CASE WHEN list_contains(f.names, 'penalty_1') THEN t.penalty_1 END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'penalty_1') THEN t.penalty_1 END END) AS penalty_1, (CASE WHEN CASE WHEN list_contains(f.names, 'penalty_2') THEN t.penalty_2 END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'penalty_2') THEN t.penalty_2 END END) AS penalty_2, (CASE WHEN CASE WHEN list_contains(f.names, 'penalty_3') THEN t.penalty_3 END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'penalty_3') THEN t.penalty_3 END END) AS penalty_3, (CASE WHEN CASE WHEN list_contains(f.names, 'penalty_4') THEN t.penalty_4 END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'penalty_4') THEN t.penalty_4 END END) AS penalty_4, (CASE WHEN CASE WHEN list_contains(f.names, 'penalty_5') THEN t.penalty_5 END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'penalty_5') THEN t.penalty_5 END END) AS penalty_5, (CASE WHEN CASE WHEN list_contains(f.names, 'rp_mult_owner_no') THEN t.rp_mult_owner_no END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'rp_mult_owner_no') THEN t.rp_mult_owner_no END END) AS rp_mult_owner_no, (CASE WHEN CASE WHEN list_contains(f.names, 'body_style') THEN t.body_style END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'body_style') THEN t.body_style END END) AS body_style, (CASE WHEN CASE WHEN list_contains(f.names, 'latitude') THEN t.latitude END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'latitude') THEN t.latitude END END) AS latitude, (CASE WHEN CASE WHEN list_contains(f.names, 'longitude') THEN t.longitude END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'longitude') THEN t.longitude END END) AS longitude, (CASE WHEN CASE WHEN list_contains(f.names, 'mar_id') THEN t.mar_id END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'mar_id') THEN t.mar_id END END) AS mar_id, (CASE WHEN CASE WHEN list_contains(f.names, 'gis_last_mod_dttm') THEN t.gis_last_mod_dttm END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'gis_last_mod_dttm') THEN t.gis_last_mod_dttm END END) AS gis_last_mod_dttm, (CASE WHEN CASE WHEN list_contains(f.names, 'ward') THEN t.ward END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'ward') THEN t.ward END END) AS ward FROM ticket_rows t JOIN (SELECT file_name, list_transform(string_split(header, ','), lambda f: replace(lower(f), ' ', '_')) AS names FROM source_files WHERE folder = 'Violations Data' AND suffix(file_name, '.csv') AND NOT contains(file_name, '/')) f ON t.source_file = f.file_name) WHERE extra_fields IS NULL) WHERE (CASE WHEN regexp_full_match(objectid, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(round(TRY_CAST(trim(objectid) AS DOUBLE)) AS BIGINT) END) IS NOT NULL), per AS (SELECT source_file, date_trunc('month', issue_date) AS issue_month, count(*) AS n, min(issue_date) AS first_issue FROM c GROUP BY 1, 2), ranked AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY issue_month IS NULL, n DESC, issue_month DESC) AS rk FROM per), main AS (SELECT source_file, issue_month AS main_month FROM ranked WHERE rk = 1) SELECT per.source_file, CAST(main.main_month AS DATE) AS main_month, sum(n)::BIGINT AS tickets, sum(CASE WHEN per.issue_month < main.main_month THEN n ELSE 0 END)::BIGINT AS late_tickets, min(first_issue) AS earliest_issue_date FROM per JOIN main USING (source_file) GROUP BY 1, 2
