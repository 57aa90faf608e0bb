SELECT file_name, CAST(unnest(range(1, len(parts) + 1)) AS INTEGER) AS position, unnest(parts) AS raw_name, replace(lower(unnest(parts)), ' ', '_') AS column_name FROM (SELECT file_name, string_split(header, ',') AS parts FROM source_files)
