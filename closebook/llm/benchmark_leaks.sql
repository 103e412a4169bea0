-- uses: document_words, document_word_runs
WITH items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark WHERE len(words) > 0),
windows AS (
    SELECT item_id, unnest(list_transform(range(len(words) - width + 1), lambda i: words[i + 1 : i + width])) AS run
    FROM items),
runs AS (
    SELECT doc_id, width, start, run[1:width] AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM document_word_runs)),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (run))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
GROUP BY ALL
