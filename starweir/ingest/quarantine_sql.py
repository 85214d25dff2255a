"""DuckDB SQL that computes the validation errors of quarantined records from an extract."""

from starweir.ingest.payloads_sql import DECODED_POLLS

RECORD_PROBLEMS = f"""{DECODED_POLLS}, wanted AS (
    SELECT poll_id, pos, unnest(['id', 'userId', 'title', 'body']) AS field,
           unnest(['integer', 'integer', 'string', 'string']) AS wanted_type
    FROM elements
)
SELECT poll_id, pos, field,
       CASE WHEN json_type IS NULL THEN 'missing' WHEN json_type = 'null' THEN 'null'
            WHEN json_type != wanted_type THEN 'wrong_type'
            WHEN field = 'id' AND count(*) OVER (PARTITION BY poll_id, field, json_type, content) > 1
                THEN 'repeated' END AS problem
FROM wanted LEFT JOIN pairs USING (poll_id, pos, field)
QUALIFY problem IS NOT NULL
"""
