SELECT source_file, line_no, (CASE WHEN regexp_full_match(fine_amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(fine_amount) AS DOUBLE)) THEN TRY_CAST(trim(fine_amount) AS DOUBLE) END) AS fine_amount, (CASE WHEN regexp_full_match(total_paid, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(total_paid) AS DOUBLE)) THEN TRY_CAST(trim(total_paid) AS DOUBLE) END) AS total_paid, (CASE WHEN regexp_full_match(penalty_1, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(penalty_1) AS DOUBLE)) THEN TRY_CAST(trim(penalty_1) AS DOUBLE) END) AS penalty_1, (CASE WHEN regexp_full_match(latitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(latitude) AS DOUBLE)) THEN TRY_CAST(trim(latitude) AS DOUBLE) END) AS latitude, (CASE WHEN regexp_full_match(longitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(longitude) AS DOUBLE)) THEN TRY_CAST(trim(longitude) AS DOUBLE) END) AS longitude FROM ticket_rows
