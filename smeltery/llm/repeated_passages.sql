-- What `jobs.repeated_passages` returns, in DuckDB SQL, from all windows of 50 words.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM split
), passages AS (
    SELECT doc_id, word, place,
           if(place + 49 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT doc_id, word, place,
           passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM passages
), covered AS (
    SELECT *, count(*) FILTER (repeated) OVER behind AS covers
    FROM repeats
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (covers > 0) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (covers = 0), '')) AS kept_sha256,
       count(*) FILTER (repeated AND covers = 1) AS n_repeats
FROM documents
LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
