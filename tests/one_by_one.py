"""Sequential pure-Python reference implementation of the ingestion rules, used to verify the Spark jobs."""

from __future__ import annotations

import json
from dataclasses import dataclass, field


def deduplicate_and_sort_polls(polls: list[dict]) -> list[dict]:
    unique_polls = {poll["poll_id"]: poll for poll in polls}.values()
    return sorted(unique_polls, key=lambda poll: (poll["polled_at"], poll["poll_id"]))


def validate_poll(poll: dict) -> tuple[str | None, list]:
    """Return the poll's failed validation stage (None if valid) and the elements of its JSON array."""
    if (
        poll["fetch_error"] is not None
        or poll["http_status"] is None
        or poll["http_status"] >= 400
    ):
        return "fetch", []
    try:
        elements = json.loads(poll["payload"] or "", parse_constant=int)
    except ValueError:
        return "payload", []
    if not isinstance(elements, list):
        return "payload", []
    if not all(map(_is_valid_post, elements)):
        return "record", elements
    if len({element["id"] for element in elements}) < len(elements):
        return "repeated_id", elements
    return None, elements


def columns(element: dict) -> dict:
    return {
        "id": element["id"],
        "user_id": element["userId"],
        "title": element["title"],
        "body": element["body"],
    }


@dataclass
class AuditedIngestionResult:
    posts: dict[int, dict]
    log: list[tuple] = field(default_factory=list)
    changes: list[tuple] = field(default_factory=list)

    @property
    def post_rows(self) -> list[tuple]:
        return [tuple(row.values()) for row in self.posts.values()]


def simulate_audited_ingestion(
    api_polls: list[dict], posts: list[dict]
) -> AuditedIngestionResult:
    """Upsert posts and log each poll, in `landed_at` order (falling back to `polled_at`)."""
    state = AuditedIngestionResult({row["id"]: dict(row) for row in posts})
    latest_versions = {}
    for poll in sorted(
        deduplicate_and_sort_polls(api_polls),
        key=lambda poll: poll.get("landed_at", poll["polled_at"]),
    ):
        failed_stage, elements = validate_poll(poll)
        polled_at = poll["polled_at"]
        inserted = 0
        updated = 0
        for incoming in map(columns, [] if failed_stage else elements):
            version = (polled_at, poll["poll_id"])
            if latest_versions.get(incoming["id"], version) > version:
                continue
            latest_versions[incoming["id"]], existing = version, state.posts.get(
                incoming["id"]
            )
            if existing is None:
                state.posts[incoming["id"]] = {
                    **incoming,
                    "ingested_at": polled_at,
                    "updated_at": None,
                    "is_deleted": False,
                }
                inserted += 1
            elif (existing["title"], existing["body"]) != (
                incoming["title"],
                incoming["body"],
            ):
                existing.update(incoming, updated_at=polled_at)
                updated += 1
            else:
                continue
            state.changes.append((*incoming.values(), polled_at))
        state.log.append(
            (
                poll["poll_id"],
                polled_at,
                len(elements),
                inserted,
                updated,
                "failed" if failed_stage else "success",
            )
        )
    return state


def simulate_overwrite_ingestion(
    api_polls: list[dict], posts: list[dict]
) -> list[tuple]:
    content_by_id = {
        row["id"]: (row["user_id"], row["title"], row["body"]) for row in posts
    }
    fetched_at = {row["id"]: row["ingested_at"] for row in posts}
    for poll in deduplicate_and_sort_polls(api_polls):
        failed_stage, elements = validate_poll(poll)
        for element in elements if failed_stage in (None, "repeated_id") else []:
            content_by_id[element["id"]] = (
                element["userId"],
                element["title"],
                element["body"],
            )
            fetched_at.setdefault(element["id"], poll["polled_at"])
    return [
        (post_id, *values, fetched_at[post_id].replace(tzinfo=None))
        for post_id, values in content_by_id.items()
    ]


def _is_valid_post(element) -> bool:
    if not isinstance(element, dict):
        return False
    ids = (element.get("id"), element.get("userId"))
    texts = (element.get("title"), element.get("body"))
    return all(type(n) is int and -(2**63) <= n < 2**63 for n in ids) and all(
        type(t) is str for t in texts
    )
