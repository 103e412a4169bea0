-- uses: document_words, document_word_runs
WITH places AS (
    SELECT doc_id, start,
           CASE WHEN run[1:4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
                WHEN run[1:4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
                WHEN run[1:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
    FROM document_word_runs)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM document_words LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY ALL
