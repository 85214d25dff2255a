"""DuckDB SQL for decoding and validating an extract's polls.

DuckDB's JSON parser accepts trailing commas and NaN, so these queries are only correct for feeds without them.
"""

DECODED_POLLS = """
WITH polls AS (
    SELECT DISTINCT *, coalesce(fetch_error IS NULL AND http_status < 400, false) AS answered FROM api_polls
), bodies AS (
    SELECT *, CASE WHEN answered AND json_valid(payload) THEN json_type(payload) END AS kind,
           CASE WHEN kind = 'ARRAY' THEN json_extract(payload, '$[*]') END AS items
    FROM polls
), elements AS (
    SELECT poll_id, polled_at, (generate_subscripts(items, 1) - 1)::INTEGER AS pos, unnest(items) AS element
    FROM bodies
), pairs AS (
    SELECT poll_id, polled_at, pos, pair.key AS field, pair.value ->> '$' AS content,
           CASE WHEN pair.type LIKE '%BIGINT' AND try_cast(content AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN pair.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN pair.type = 'VARCHAR' THEN 'string'
                ELSE lower(pair.type) END AS json_type
    FROM elements, json_each(CASE WHEN json_type(element) = 'OBJECT' THEN element END) pair
    QUALIFY row_number() OVER (PARTITION BY poll_id, pos, pair.key ORDER BY pair.id DESC) = 1
), records AS (
    SELECT poll_id, polled_at, pos,
           (max(content) FILTER (field = 'id' AND json_type = 'integer'))::BIGINT AS id,
           (max(content) FILTER (field = 'userId' AND json_type = 'integer'))::BIGINT AS user_id,
           max(content) FILTER (field = 'title' AND json_type = 'string') AS title,
           max(content) FILTER (field = 'body' AND json_type = 'string') AS body
    FROM elements LEFT JOIN pairs USING (poll_id, polled_at, pos)
    GROUP BY ALL
), verdicts AS (
    SELECT poll_id, polled_at, url, coalesce(len(items), 0) AS records_fetched,
           CASE WHEN NOT answered THEN 'fetch' WHEN items IS NULL THEN 'payload'
                WHEN unfit THEN 'record' WHEN repeats THEN 'repeated_id' END AS stage
    FROM bodies LEFT JOIN (
        SELECT poll_id, count(id) > count(DISTINCT id) AS repeats,
               bool_or(id IS NULL OR user_id IS NULL OR title IS NULL OR body IS NULL) AS unfit
        FROM records GROUP BY ALL
    ) USING (poll_id)
), accepted AS (
    SELECT records.*, url FROM records JOIN verdicts USING (poll_id) WHERE stage IS NULL
)"""

PAYLOAD_SHAPES = f"""{DECODED_POLLS}
SELECT poll_id, url,
       CASE WHEN NOT answered THEN 'fetch_failed' WHEN kind IS NULL THEN 'malformed'
            WHEN kind != 'ARRAY' THEN 'not_array' WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS shape,
       len(items) AS n_records
FROM bodies
"""

POST_RECORDS = f"""{DECODED_POLLS}
SELECT * EXCLUDE (polled_at) FROM records
"""
