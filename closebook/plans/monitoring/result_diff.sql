SELECT text_value, numbers[1] AS number_1, numbers[2] AS number_2, numbers[3] AS number_3,
       count(*) FILTER (side = 'left') AS left_count, count(*) FILTER (side = 'right') AS right_count
FROM (
    SELECT 'left' AS side, periode AS text_value,
           list_sort([centre_cout_id, compte_id, montant_budget]::DECIMAL(28, 2)[], 'ASC', 'NULLS LAST') AS numbers
    FROM fin_budget
    UNION ALL
    SELECT 'right', periode_cible,
           list_sort([montant_forecast, compte_id, centre_cout_id]::DECIMAL(28, 2)[], 'ASC', 'NULLS LAST')
    FROM fin_forecast)
GROUP BY 1, 2, 3, 4 HAVING left_count <> right_count
