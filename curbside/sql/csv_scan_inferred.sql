SELECT source_file, line_no, datetime, temp, precip, snow, sealevelpressure, preciptype FROM (SELECT source_file, line_no, name, datetime, (CASE WHEN regexp_full_match(temp, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(temp) AS DOUBLE)) THEN TRY_CAST(trim(temp) AS DOUBLE) END) AS temp, (CASE WHEN regexp_full_match(feelslike, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(feelslike) AS DOUBLE)) THEN TRY_CAST(trim(feelslike) AS DOUBLE) END) AS feelslike, (CASE WHEN regexp_full_match(dew, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(dew) AS DOUBLE)) THEN TRY_CAST(trim(dew) AS DOUBLE) END) AS dew, (CASE WHEN regexp_full_match(humidity, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(humidity) AS DOUBLE)) THEN TRY_CAST(trim(humidity) AS DOUBLE) END) AS humidity, (CASE WHEN regexp_full_match(precip, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(precip) AS DOUBLE)) THEN TRY_CAST(trim(precip) AS DOUBLE) END) AS precip, (CASE WHEN regexp_full_match(precipprob, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(precipprob) AS DOUBLE)) THEN TRY_CAST(trim(precipprob) AS DOUBLE) END) AS precipprob, preciptype, (CASE WHEN regexp_full_match(snow, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(snow) AS DOUBLE)) THEN TRY_CAST(trim(snow) AS DOUBLE) END) AS snow, (CASE WHEN regexp_full_match(snowdepth, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(snowdepth) AS DOUBLE)) THEN TRY_CAST(trim(snowdepth) AS DOUBLE) END) AS snowdepth, (CASE WHEN regexp_full_match(windgust, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(windgust) AS DOUBLE)) THEN TRY_CAST(trim(windgust) AS DOUBLE) END) AS windgust, (CASE WHEN regexp_full_match(windspeed, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(windspeed) AS DOUBLE)) THEN TRY_CAST(trim(windspeed) AS DOUBLE) END) AS windspeed, (CASE WHEN regexp_full_match(winddir, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(winddir) AS DOUBLE)) THEN TRY_CAST(trim(winddir) AS DOUBLE) END) AS winddir, (CASE WHEN regexp_full_match(sealevelpressure, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(sealevelpressure) AS DOUBLE)) THEN TRY_CAST(trim(sealevelpressure) AS DOUBLE) END) AS sealevelpressure, (CASE WHEN regexp_full_match(cloudcover, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(cloudcover) AS DOUBLE)) THEN TRY_CAST(trim(cloudcover) AS DOUBLE) END) AS cloudcover, (CASE WHEN regexp_full_match(visibility, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(visibility) AS DOUBLE)) THEN TRY_CAST(trim(visibility) AS DOUBLE) END) AS visibility, (CASE WHEN regexp_full_match(solarradiation, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(solarradiation) AS DOUBLE)) THEN TRY_CAST(trim(solarradiation) AS DOUBLE) END) AS solarradiation, (CASE WHEN regexp_full_match(solarenergy, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(solarenergy) AS DOUBLE)) THEN TRY_CAST(trim(solarenergy) AS DOUBLE) END) AS solarenergy, (CASE WHEN regexp_full_match(uvindex, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(uvindex) AS DOUBLE)) THEN TRY_CAST(trim(uvindex) AS DOUBLE) END) AS uvindex, (CASE WHEN regexp_full_match(severerisk, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND NOT isinf(TRY_CAST(trim(severerisk) AS DOUBLE)) THEN TRY_CAST(trim(severerisk) AS DOUBLE) END) AS severerisk, conditions, icon, stations FROM (SELECT t.source_file, t.line_no, (CASE WHEN CASE WHEN list_contains(f.names, 'name') THEN t.name END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'name') THEN t.name END END) AS name, (CASE WHEN CASE WHEN list_contains(f.names, 'datetime') THEN t.datetime END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'datetime') THEN t.datetime END END) AS datetime, (CASE WHEN CASE WHEN list_contains(f.names, 'temp') THEN t.temp END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'temp') THEN t.temp END END) AS temp, (CASE WHEN CASE WHEN list_contains(f.names, 'feelslike') THEN t.feelslike END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'feelslike') THEN t.feelslike END END) AS feelslike, (CASE WHEN CASE WHEN list_contains(f.names, 'dew') THEN t.dew END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'dew') THEN t.dew END END) AS dew, (CASE WHEN CASE WHEN list_contains(f.names, 'humidity') THEN t.humidity END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'humidity') THEN t.humidity END END) AS humidity, (CASE WHEN CASE WHEN list_contains(f.names, 'precip') THEN t.precip END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'precip') THEN t.precip END END) AS precip, (CASE WHEN CASE WHEN list_contains(f.names, 'precipprob') THEN t.precipprob END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'precipprob') THEN t.precipprob END END) AS precipprob, (CASE WHEN CASE WHEN list_contains(f.names, 'preciptype') THEN t.preciptype END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'preciptype') THEN t.preciptype END END) AS preciptype, (CASE WHEN CASE WHEN list_contains(f.names, 'snow') THEN t.snow END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'snow') THEN t.snow END END) AS snow, (CASE WHEN CASE WHEN list_contains(f.names, 'snowdepth') THEN t.snowdepth END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'snowdepth') THEN t.snowdepth END END) AS snowdepth, (CASE WHEN CASE WHEN list_contains(f.names, 'windgust') THEN t.windgust END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'windgust') THEN t.windgust END END) AS windgust, (CASE WHEN CASE WHEN list_contains(f.names, 'windspeed') THEN t.windspeed END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'windspeed') THEN t.windspeed END END) AS windspeed, (CASE WHEN CASE WHEN list_contains(f.names, 'winddir') THEN t.winddir END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'winddir') THEN t.winddir END END) AS winddir, (CASE WHEN CASE WHEN list_contains(f.names, 'sealevelpressure') THEN t.sealevelpressure END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'sealevelpressure') THEN t.sealevelpressure END END) AS sealevelpressure, (CASE WHEN CASE WHEN list_contains(f.names, 'cloudcover') THEN t.cloudcover END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'cloudcover') THEN t.cloudcover END END) AS cloudcover, (CASE WHEN CASE WHEN list_contains(f.names, 'visibility') THEN t.visibility END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'visibility') THEN t.visibility END END) AS visibility, (CASE WHEN CASE WHEN list_contains(f.names, 'solarradiation') THEN t.solarradiation END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'solarradiation') THEN t.solarradiation END END) AS solarradiation, (CASE WHEN CASE WHEN list_contains(f.names, 'solarenergy') THEN t.solarenergy END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'solarenergy') THEN t.solarenergy END END) AS solarenergy, (CASE WHEN CASE WHEN list_contains(f.names, 'uvindex') THEN t.uvindex END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'uvindex') THEN t.uvindex END END) AS uvindex, (CASE WHEN CASE WHEN list_contains(f.names, 'severerisk') THEN t.severerisk END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'severerisk') THEN t.severerisk END END) AS severerisk, (CASE WHEN CASE WHEN list_contains(f.names, 'conditions') THEN t.conditions END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'conditions') THEN t.conditions END END) AS conditions, (CASE WHEN CASE WHEN list_contains(f.names, 'icon') THEN t.icon END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'icon') THEN t.icon END END) AS icon, (CASE WHEN CASE WHEN list_contains(f.names, 'stations') THEN t.stations END IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CASE WHEN list_contains(f.names, 'stations') THEN t.stations END END) AS stations FROM weather_rows t JOIN (SELECT file_name, list_transform(string_split(header, ','), lambda f: replace(lower(f), ' ', '_')) AS names FROM source_files WHERE folder = 'Weather Data' AND suffix(file_name, '.csv') AND NOT contains(file_name, '/')) f ON t.source_file = f.file_name))
