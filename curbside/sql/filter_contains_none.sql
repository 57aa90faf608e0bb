SELECT ticket_id, violation_desc FROM violations
WHERE lower(strip_accents(violation_desc)) NOT LIKE '%up to ten mph%'
  AND lower(strip_accents(violation_desc)) NOT LIKE '%10 mph%'
