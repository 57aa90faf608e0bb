WITH spellings AS (
  SELECT lower(strip_accents(issuing_agency_name)) AS name_key, issuing_agency_name AS spelling, count(*) AS n
  FROM violations GROUP BY 1, 2
)
SELECT list_sort(list_filter(list(spelling), lambda x: x IS NOT NULL))[1] AS first_spelling,
       list_sort(list_filter(list(spelling), lambda x: x IS NOT NULL)) AS spellings,
       sum(n)::BIGINT AS tickets
FROM spellings GROUP BY name_key
