SELECT source_file, line_no, (CASE WHEN regexp_full_match(objectid, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(round(TRY_CAST(trim(objectid) AS DOUBLE)) AS BIGINT) END) AS ticket_id FROM ticket_rows WHERE (CASE WHEN regexp_full_match(objectid, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(round(TRY_CAST(trim(objectid) AS DOUBLE)) AS BIGINT) END) IS NOT NULL
