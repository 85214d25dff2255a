"""DuckDB SQL for the posts table that the overwrite ingestion produces from an extract."""

from starweir.ingest.payloads_sql import DECODED_POLLS

OVERWRITTEN_POSTS = f"""{DECODED_POLLS}, written AS (
    SELECT id, user_id, title, body, ingested_at FROM posts
    UNION ALL BY NAME
    SELECT records.* FROM records JOIN verdicts USING (poll_id) WHERE stage IS NULL OR stage = 'repeated_id'
)
SELECT id, user_id, title, body,
       make_timestamp(epoch_us(coalesce(min(ingested_at) OVER post, min(polled_at) OVER post))) AS fetched_at
FROM written
WINDOW post AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC NULLS LAST, poll_id DESC, pos DESC) = 1
"""
