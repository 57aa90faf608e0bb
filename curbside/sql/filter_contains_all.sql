SELECT ticket_id, violation_desc FROM violations
WHERE lower(strip_accents(violation_desc)) LIKE '%speed%' AND lower(strip_accents(violation_desc)) LIKE '%mph%'
