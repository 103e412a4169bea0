-- Each word of each document, with the nine that follow it.
-- uses: document_words
SELECT doc_id, start,
       list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM document_words)
