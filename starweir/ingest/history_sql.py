"""DuckDB SQL for an extract's post change history and the merge of its latest records."""

from starweir.ingest.audited_sql import POST_VERSIONS
from starweir.ingest.payloads_sql import DECODED_POLLS

CHANGE_HISTORY = f"""{POST_VERSIONS}
SELECT id, version::INTEGER AS version, user_id, title, body, valid_from, valid_to FROM versions
"""

POSTS_AT_HALF_PAST_ONE = f"""
SELECT *
FROM ({CHANGE_HISTORY})
WHERE valid_from <= TIMESTAMPTZ '2025-06-15 01:30:00+00'
  AND coalesce(valid_to > TIMESTAMPTZ '2025-06-15 01:30:00+00', true)
"""

MERGE_PREVIEW = f"""{DECODED_POLLS}, batch AS (
    FROM accepted QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, poll_id DESC) = 1
), effective AS (
    FROM batch ANTI JOIN posts USING (id, title, body)
)
SELECT id, if(id IN (SELECT id FROM posts), 'updated', 'inserted') AS action, user_id, title, body
FROM effective
UNION ALL
SELECT id, if(id IN (SELECT id FROM batch), 'unchanged', 'retained'), user_id, title, body
FROM posts ANTI JOIN effective USING (id)
"""

MERGE_COUNTS = f"""
SELECT count(*) FILTER (action != 'retained') AS records_fetched,
       count(*) FILTER (action = 'inserted') AS records_inserted,
       count(*) FILTER (action = 'updated') AS records_updated
FROM ({MERGE_PREVIEW})
"""
