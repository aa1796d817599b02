-- Every message with its JSON object, its timestamp field and the time that this field states.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                   THEN payload END AS body
    FROM telemetry_messages
), stamps AS (
    SELECT *, body ->> 'timestamp' AS stamp,
           regexp_extract(body ->> 'timestamp',
               '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?\z',
               ['clock', 'shift']) AS parts
    FROM bodies
)
SELECT *,
       TRY_CAST(parts.clock || coalesce(nullif(parts.shift, ''), 'Z') AS TIMESTAMPTZ) AS event_time
FROM stamps
