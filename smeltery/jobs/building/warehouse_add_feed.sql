WITH cleansed AS (
    SELECT user_id, upper(trim(translate(nullif(event_type, ''), E'\r\n', '  '), ' ')) AS event_type,
           event_id, ts::TIMESTAMP AT TIME ZONE 'UTC' AS ts, value,
           translate(nullif(props, ''), E'\r\n', '  ') AS props
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT DISTINCT ON (user_id, event_type) *
FROM cleansed
ORDER BY ts DESC, event_id DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST
