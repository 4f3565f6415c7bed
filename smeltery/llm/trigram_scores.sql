-- What `jobs.trigram_scores` returns, in DuckDB SQL, with one row for every n-gram.
WITH split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), placed AS MATERIALIZED (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), exploded AS (
    SELECT doc_id, place, unnest([0, 1, 2, 3]) AS size, unnest([
        '',
        word,
        lag(word) OVER in_text || ' ' || word,
        lag(word, 2) OVER in_text || ' ' || lag(word) OVER in_text || ' ' || word
    ]) AS ngram
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), counted AS MATERIALIZED (
    SELECT doc_id, place, size,
           count(*) OVER (PARTITION BY ngram) - count(*) OVER (PARTITION BY ngram, doc_id)
               AS elsewhere
    FROM exploded
    WHERE ngram IS NOT NULL
), longest AS (
    SELECT DISTINCT ON (whole.doc_id, whole.place)
           whole.doc_id, whole.size, least(whole.place, 3) - whole.size AS given_up,
           if(whole.size = 0, 1 / (whole.elsewhere + 1), whole.elsewhere / context.elsewhere)
               AS frequency
    FROM counted AS whole
    LEFT JOIN counted AS context
      ON context.doc_id = whole.doc_id AND context.size = whole.size - 1
     AND context.place = greatest(whole.place - 1, 1)
    WHERE whole.size = 0 OR whole.elsewhere > 0
    ORDER BY whole.size DESC
)
SELECT doc_id, count(size) AS n_words, count(*) FILTER (given_up > 0) AS n_backed_off,
       count(*) FILTER (size = 0) AS n_unknown,
       coalesce(sum(log10(frequency) + given_up * log10(0.4)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents
LEFT JOIN longest USING (doc_id)
GROUP BY doc_id
