"""DuckDB SQL for inspecting an extract's posts table."""

POSTS_PREVIEW = (
    "SELECT *, count(*) OVER () AS total_posts FROM posts ORDER BY id LIMIT 10"
)

AUTHOR_ACTIVITY_IN_MAY = """
SELECT user_id, count(*) AS post_count, count(updated_at) AS updated_posts,
       count(*) FILTER (is_deleted) AS deleted_posts,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM posts
WHERE ingested_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
GROUP BY ALL
"""
