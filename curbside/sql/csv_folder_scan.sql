SELECT file_name, folder FROM source_files WHERE folder = 'Violations Data' AND suffix(file_name, '.csv') AND NOT contains(file_name, '/')
