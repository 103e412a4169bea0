-- uses: catalog_columns
WITH counted AS (
    SELECT node_id, col_name, count(*) FILTER (test.status IN ('pass', 'success')) AS ok_count,
           count(*) FILTER (test.status = 'warn') AS warn_count,
           count(*) FILTER (test.status IN ('fail', 'error')) AS fail_count,
           count(*) - ok_count - warn_count - fail_count AS unknown_count
    FROM (SELECT *, unnest(tests) AS test FROM catalog_columns WHERE latest AND col_name IS NOT NULL)
    GROUP BY 1, 2)
SELECT node_id, col_name,
       CASE WHEN fail_count > 0 THEN 'fail' WHEN warn_count > 0 THEN 'warn' WHEN unknown_count > 0 THEN 'unknown'
            ELSE 'ok' END AS status,
       ok_count, warn_count, fail_count, unknown_count, (sum(ok_count) OVER ())::BIGINT AS tests_ok,
       (sum(ok_count + warn_count + fail_count + unknown_count) OVER ())::BIGINT AS tests_total
FROM counted
