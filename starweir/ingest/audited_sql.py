"""DuckDB SQL queries that compute the expected output of the audited ingestion from an extract."""

from starweir.ingest.payloads_sql import DECODED_POLLS

_VERSIONS_CTE = """sightings AS (
    SELECT id, user_id, title, body, coalesce(updated_at, ingested_at) AS valid_from FROM posts
    UNION ALL BY NAME
    SELECT id, user_id, title, body, polled_at AS valid_from, polled_at, poll_id FROM applied
), versions AS (
    SELECT *, row_number() OVER in_turn AS version, lead(valid_from) OVER in_turn AS valid_to
    FROM (
        FROM sightings
        QUALIFY [title, body] IS DISTINCT FROM
                lag([title, body]) OVER (PARTITION BY id ORDER BY polled_at NULLS FIRST, poll_id)
    )
    WINDOW in_turn AS (PARTITION BY id ORDER BY polled_at NULLS FIRST, poll_id)
)"""

POST_VERSIONS = f"{DECODED_POLLS}, applied AS (FROM accepted), {_VERSIONS_CTE}"

_FINAL_POSTS = """
SELECT id, latest.user_id, latest.title, latest.body, coalesce(ingested_at, opening.polled_at) AS ingested_at,
       if(latest.version > 1, latest.polled_at, updated_at) AS updated_at,
       coalesce(is_deleted, false) AS is_deleted
FROM (FROM versions WHERE valid_to IS NULL) latest
JOIN (FROM versions WHERE version = 1) opening USING (id)
LEFT JOIN posts USING (id)
"""

AUDITED_POSTS = POST_VERSIONS + _FINAL_POSTS

# Arrival order comes from `poll_landings`. A record is applied only if its poll is the latest so far for that post.
POSTS_AFTER_LATE_POLLS = f"""{DECODED_POLLS}, applied AS (
    FROM accepted LEFT JOIN (SELECT poll_id, min(landed_at) AS landed FROM poll_landings GROUP BY ALL) USING (poll_id)
    QUALIFY (polled_at, poll_id) =
            max((polled_at, poll_id)) OVER (PARTITION BY id ORDER BY coalesce(landed, polled_at), polled_at, poll_id)
), {_VERSIONS_CTE}{_FINAL_POSTS}"""

# Excludes the error message text and the attribution columns.
RUN_COUNTS = f"""{POST_VERSIONS}
SELECT poll_id AS id, verdicts.polled_at AS run_at, if(stage IS NULL, 'success', 'failed') AS status,
       records_fetched, count(*) FILTER (version = 1) AS records_inserted,
       count(*) FILTER (version > 1) AS records_updated
FROM verdicts LEFT JOIN versions USING (poll_id)
GROUP BY ALL
"""

RECENT_RUNS = f"FROM ({RUN_COUNTS}) ORDER BY run_at DESC, id DESC LIMIT 5"

FIRST_LOADED_POSTS = f"""{DECODED_POLLS}
SELECT id, user_id, title, body, TIMESTAMPTZ '2025-06-15 03:00:00+00' AS ingested_at,
       NULL::TIMESTAMPTZ AS updated_at, false AS is_deleted
FROM accepted
QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, poll_id) = 1
"""
