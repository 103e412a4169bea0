-- uses: accepted_sales, usable_budget
WITH RECURSIVE subtree (top, member) AS (
    SELECT centre_cout_id, centre_cout_id FROM fin_centre
    UNION SELECT top, centre_cout_id FROM subtree JOIN fin_centre ON centre_parent_id = member),
rooted (top, root_id, depth) AS (
    SELECT c.centre_cout_id, c.centre_cout_id, 0
    FROM fin_centre c ANTI JOIN fin_centre p ON p.centre_cout_id = c.centre_parent_id
    UNION ALL SELECT centre_cout_id, root_id, depth + 1 FROM rooted JOIN fin_centre ON centre_parent_id = top)
SELECT top AS centre_cout_id, root_id, depth, count(*) AS subtree_size,
       coalesce(sum(actual), 0) AS montant_reel, coalesce(sum(budget), 0) AS montant_budget
FROM subtree LEFT JOIN rooted USING (top)
LEFT JOIN (SELECT centre_cout_id AS member, sum(montant_reel) AS actual FROM accepted_sales GROUP BY 1) USING (member)
LEFT JOIN (SELECT centre_cout_id AS member, sum(montant_budget) AS budget FROM usable_budget GROUP BY 1) USING (member)
GROUP BY top, root_id, depth
