"""DuckDB SQL for computing deletion flags from an extract."""

from starweir.ingest.payloads_sql import DECODED_POLLS

DELETION_FLAGS = f"""{DECODED_POLLS}, seen AS (
    SELECT id, min(age) > 1 AS vanished, max(polled_at) AS last_seen_at
    FROM (SELECT *, rank() OVER (PARTITION BY url ORDER BY polled_at DESC, poll_id DESC) AS age FROM accepted)
    GROUP BY id
)
SELECT id, coalesce(vanished, is_deleted) AS is_deleted, last_seen_at FROM seen FULL JOIN posts USING (id)
"""
