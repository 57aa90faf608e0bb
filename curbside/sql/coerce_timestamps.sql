SELECT source_file, line_no, CAST((CASE WHEN regexp_full_match(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*') THEN TRY_CAST(regexp_extract(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 1) || '-' || lpad(regexp_extract(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 2), 2, '0') || '-' || lpad(regexp_extract(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 3), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) WHEN regexp_full_match(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*') THEN TRY_CAST(regexp_extract(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 1) || '-' || lpad(regexp_extract(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 2), 2, '0') || '-' || lpad(regexp_extract(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 3), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) WHEN regexp_full_match(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*') THEN TRY_CAST(regexp_extract(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 3) || '-' || lpad(regexp_extract(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 1), 2, '0') || '-' || lpad(regexp_extract(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 2), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(issue_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) END) AS DATE) AS issue_date, CAST((CASE WHEN regexp_full_match(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*') THEN TRY_CAST(regexp_extract(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 1) || '-' || lpad(regexp_extract(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 2), 2, '0') || '-' || lpad(regexp_extract(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 3), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) WHEN regexp_full_match(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*') THEN TRY_CAST(regexp_extract(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 1) || '-' || lpad(regexp_extract(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 2), 2, '0') || '-' || lpad(regexp_extract(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 3), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) WHEN regexp_full_match(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*') THEN TRY_CAST(regexp_extract(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 3) || '-' || lpad(regexp_extract(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 1), 2, '0') || '-' || lpad(regexp_extract(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 2), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(disposition_date, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) END) AS DATE) AS disposition_date, (CASE WHEN regexp_full_match(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*') THEN TRY_CAST(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 1) || '-' || lpad(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 2), 2, '0') || '-' || lpad(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 3), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) WHEN regexp_full_match(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*') THEN TRY_CAST(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 1) || '-' || lpad(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 2), 2, '0') || '-' || lpad(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 3), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{4})/(\d{1,2})/(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) WHEN regexp_full_match(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*') THEN TRY_CAST(regexp_extract(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 3) || '-' || lpad(regexp_extract(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 1), 2, '0') || '-' || lpad(regexp_extract(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 2), 2, '0') || ' ' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 4), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 5), ''), '0'), 2, '0') || ':' || lpad(coalesce(nullif(regexp_extract(gis_last_mod_dttm, '\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d{1,9})?)?)?\s*', 6), ''), '0'), 2, '0') AS TIMESTAMP) END) AS last_modified FROM ticket_rows
