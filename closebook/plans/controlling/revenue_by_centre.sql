-- uses: accepted_sales
SELECT libelle AS centre, 'Salarie_' || sha256('test-salt' || responsable)[1:10] AS responsable,
       sum(montant_reel) AS ca, rank() OVER (ORDER BY sum(montant_reel) DESC) AS ca_rank
FROM accepted_sales JOIN fin_centre USING (centre_cout_id) GROUP BY 1, 2
