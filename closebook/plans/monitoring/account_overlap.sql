WITH sold AS (SELECT compte_id, count(*) AS n FROM crm_vente GROUP BY 1),
planned AS (SELECT compte_id, count(*) AS n FROM fin_budget GROUP BY 1),
common AS (
    SELECT compte_id, count(centre_cout_id) AS n
    FROM (SELECT compte_id, centre_cout_id FROM crm_vente INTERSECT SELECT compte_id, centre_cout_id FROM fin_budget)
    GROUP BY 1)
SELECT compte_id, coalesce(sold.n, 0) AS vente_rows, coalesce(planned.n, 0) AS budget_rows,
       vente_rows > 0 AND budget_rows > 0 AS shared, coalesce(common.n, 0) AS shared_centres,
       bool_or(shared) OVER () AS check_passed
FROM sold FULL JOIN planned USING (compte_id) LEFT JOIN common USING (compte_id)
WHERE compte_id IS NOT NULL
