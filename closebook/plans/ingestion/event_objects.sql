-- Documents that are JSON objects. DuckDB also reads trailing commas, NaN and Infinity, which JSON has not.
SELECT event_id, doc, object
FROM (SELECT *, IF(json_valid(doc), doc, 'null') AS object FROM app_log)
WHERE json_type(object) = 'OBJECT'
  AND NOT regexp_matches(regexp_replace(doc, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
