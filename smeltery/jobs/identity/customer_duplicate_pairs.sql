-- DuckDB's edit distance counts bytes, so the test on code points is spelt out.
WITH people AS (
    SELECT customer_id, birth_date, lower(first_name || ' ' || last_name) AS name
    FROM dim_customers_conformed
    WHERE first_name <> '' AND last_name <> ''
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, birth_date,
       (a.name <> b.name)::INTEGER AS distance
FROM people a
JOIN people b USING (birth_date)
WHERE a.customer_id < b.customer_id
  AND abs(length(a.name) - length(b.name)) <= 1
  AND list_bool_or([left(a.name, i) = left(b.name, i)
                        AND (a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:])
                             OR a.name[i + 1:] = b.name[i + 2:])
                    FOR i IN range(length(a.name) + 1)])
