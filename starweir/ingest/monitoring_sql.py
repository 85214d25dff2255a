"""DuckDB SQL for finding failed polls, outages, schema drift and conflicts in an extract."""

from starweir.ingest.payloads_sql import DECODED_POLLS

FAILED_RUNS = f"""{DECODED_POLLS}
SELECT poll_id AS id, polled_at AS run_at, url, stage,
       min(polled_at) FILTER (stage IS NULL) OVER (PARTITION BY url ORDER BY polled_at DESC, poll_id DESC)
           AS recovered_at
FROM verdicts
QUALIFY stage IS NOT NULL
"""

FEED_OUTAGES = f"""{DECODED_POLLS}, spells AS (
    SELECT url, answers, min(polled_at) AS gap_start, count(*) - 1 AS failed_polls
    FROM (SELECT *, sum(answered::INTEGER) OVER (PARTITION BY url ORDER BY polled_at, poll_id) AS answers FROM polls)
    WHERE answers > 0
    GROUP BY ALL
)
SELECT url, gap_start, lead(gap_start) OVER (PARTITION BY url ORDER BY answers) AS gap_end, failed_polls
FROM spells
QUALIFY epoch_us(coalesce(gap_end, (SELECT max(polled_at) FROM polls))) - epoch_us(gap_start) > 900_000_000
"""

SCHEMA_DRIFT = f"""{DECODED_POLLS}
SELECT field, json_type, count(*) AS record_count, count(DISTINCT poll_id) AS poll_count,
       min(polled_at) AS first_seen_at, max(polled_at) AS last_seen_at,
       field IN ('id', 'userId') AND json_type = 'integer' OR field IN ('title', 'body') AND json_type = 'string'
           AS expected
FROM pairs
GROUP BY ALL
"""

FEED_CONFLICTS = f"""{DECODED_POLLS}
SELECT id, count(*) AS url_count, count(DISTINCT [title, body]) AS text_count,
       max(polled_at) AS last_listed_at
FROM (FROM accepted QUALIFY rank() OVER (PARTITION BY url ORDER BY polled_at DESC, poll_id DESC) = 1)
GROUP BY id
HAVING text_count > 1
"""
