-- uses: accepted_sales
SELECT jour, year(jour)::INT AS annee, month(jour)::INT AS mois, quarter(jour)::INT AS trimestre,
       make_date(year(jour), month(jour), 1) AS premier_jour_mois,
       count(vente_id) AS sale_count, coalesce(sum(montant_reel), 0) AS ca
FROM (SELECT range::DATE AS jour FROM range(DATE '2023-01-01', DATE '2028-01-01', INTERVAL 1 DAY))
LEFT JOIN accepted_sales ON date_vente = jour
GROUP BY jour
