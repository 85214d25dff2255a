from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql.functions import expr

from starweir.ingest import (
    monitoring,
    payloads,
    payloads_sql,
    quarantine,
    quarantine_sql,
)
from starweir.ingest.tables import POST_FIELDS
from starweir.operators.json_records import check_required, check_types
from starweir.plans import presets
from tests import odd_data, one_by_one
from tests.building import make_poll, make_polls_df, record
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (payloads.check_payloads, payloads_sql.PAYLOAD_SHAPES),
        (payloads.extract_post_records, payloads_sql.POST_RECORDS),
        (presets.quarantine_post_records, quarantine_sql.RECORD_PROBLEMS),
    ],
    ids=["shapes", "records", "quarantine"],
)
def test_matches_sql(spark, extract, job, statement):
    assert_matches_sql(job(spark, extract), extract, statement)


def test_well_formed_payload_requires_single_complete_json_value(spark):
    # These payloads are intentionally corrupted.
    payloads_by_shape = {
        "malformed": [
            None,
            "",
            " ",
            "[1] x",
            "[1],[2]",
            "[1]]",
            "[1,]",
            "[NaN]",
            "['a']",
            '["a\tb"]',
            "[01]",
            "1 2",
        ],
        "not_array": ["null", "{}", '"[1]"', " 7 ", "true", '{"a":1,"a":2}'],
        "empty": ["[]", " [\n] "],
        "ok": ["[null]", '[{"a":1,"a":2}]', "[[1,2,3]]"],
    }
    cases = [
        (shape, text) for shape, texts in payloads_by_shape.items() for text in texts
    ]
    polls_df = make_polls_df(
        spark, *(make_poll(poll_id, text) for poll_id, (_, text) in enumerate(cases))
    )
    expected = [
        (n, "feed", shape, {"empty": 0, "ok": 1}.get(shape))
        for n, (shape, _) in enumerate(cases)
    ]
    assert_same_rows(payloads.classify_payloads(polls_df), expected)


def test_fuzzed_payload_validation_matches_python_reference(spark):
    # Intentionally corrupt valid payloads by deleting characters and inserting JSON fragments.
    rng = Random(0)
    fragments = [
        *'[]{},:"\\ -.0e\t',
        "",
        "null",
        "true",
        "NaN",
        '"id":',
        ',"id":2',
        ',"title":5',
        ',"x":[{}]',
    ]
    valid_elements = [
        json.dumps(record(n, title), ensure_ascii=False)
        for n, title in enumerate(odd_data.TEXTS)
    ]

    def make_fuzzed_payload() -> str:
        text = f"[{','.join(rng.choices(valid_elements * 3 + odd_data.EDGE_CASE_ELEMENTS[:-1], k=rng.randrange(4)))}]"
        for _ in range(rng.randrange(3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.randrange(2) :]
            )
        return text

    polls = [make_poll(poll_id, make_fuzzed_payload()) for poll_id in range(20_000)]
    expected = []
    for poll in polls:
        failed_stage, elements = one_by_one.validate_poll(poll)
        records = (
            None
            if failed_stage
            else [one_by_one.columns(element) for element in elements]
        )
        expected.append(
            (poll["poll_id"], poll["payload"], len(elements), failed_stage, records)
        )
    validated_df = payloads.validate_polls(make_polls_df(spark, *polls))
    assert_same_rows(
        validated_df.select(
            "poll_id", "payload", "records_fetched", "failed_stage", "records"
        ),
        expected,
    )


def test_json_like_strings_are_distinguished_from_other_json_types(spark):
    values = [
        "7",
        "-0.5",
        "1e999",
        "true",
        "false",
        "[]",
        '["a"]',
        '{"a":1}',
        '"Infinity"',
    ]
    titles = [*values, *map(json.dumps, values)]
    polls = [
        make_poll(n, f'[{{"id":1,"userId":1,"title":{title},"body":""}}]')
        for n, title in enumerate(titles)
    ]
    expected = [
        (n, title if isinstance(title, str) else None)
        for n, title in enumerate(map(json.loads, titles))
    ]
    assert_same_rows(
        payloads.typed_records(make_polls_df(spark, *polls)).select("poll_id", "title"),
        expected,
    )


def test_rejects_trailing_content_after_array(spark):
    # These payloads are intentionally malformed in ways that could parse inside a wrapper added by the parser.
    valid_json = json.dumps([record(1)])
    texts = [
        f"{valid_json},{valid_json}",
        f'{valid_json}],"parts":[{valid_json}',
        f'{valid_json}],"x":[[]',
        f"{valid_json}]}}",
        f"{valid_json},0]",
    ]
    validated_df = payloads.validate_polls(
        make_polls_df(spark, *(make_poll(n, text) for n, text in enumerate(texts)))
    )
    assert collect_rows(validated_df.select("failed_stage")) == [("payload",)] * len(
        texts
    )


def test_error_messages_describe_failure_reason(spark):
    polls_df = make_polls_df(
        spark,
        make_poll(1, [record(1)]),
        make_poll(2, None, http_status=None, fetch_error="timed out"),
        make_poll(3, [record(1)], http_status=503),
        make_poll(4, "{}"),
        make_poll(5, [record(1), record(2, author="7")]),
        make_poll(6, [record(1), record(1)]),
    )
    assert [
        row[0]
        for row in collect_rows(
            payloads.validate_polls(polls_df).orderBy("poll_id").select("error_message")
        )
    ] == [
        None,
        "timed out",
        "HTTP status 503",
        "the payload is not a well-formed JSON array",
        "record 1 has no usable userId",
        "an id occurs more than once",
    ]


def test_distinguishes_missing_null_and_mistyped_fields(spark):
    records_df = payloads.parse_records(
        make_polls_df(
            spark, make_poll(1, [{"id": "7", "userId": None, "title": ""}, 5])
        )
    )
    checked_df = check_types(check_required(records_df, POST_FIELDS), POST_FIELDS)
    assert collect_rows(
        checked_df.orderBy("pos").select("missing_fields", "null_fields", "type_errors")
    ) == [
        (["body"], ["userId"], ["id"]),
        (["id", "userId", "title", "body"], [], []),
    ]


def test_long_strings_and_arrays_are_not_truncated(spark):
    records = [record(0, body="line\n" * 400_000), *map(record, range(1, 20_000))]
    latest_df = payloads.get_latest_records(make_polls_df(spark, make_poll(1, records)))
    assert_same_rows(
        latest_df, [tuple(one_by_one.columns(element).values()) for element in records]
    )


def test_ignores_extra_fields_exceeding_parser_limits(spark):
    extra_fields = [
        f'"big": -{"9" * 1001}.{"1" * 2000}',
        f'"deep": {"[" * 1001}"]"{"]" * 1001}',
        '"deeper": ' + '{"a":[' * 20_000 + "]}" * 20_000,
        '"' + "k\\u00e9\\n" * 20_000 + '" : 1',
    ]
    # A numeric-looking title triggers the strict parsing path. Both kinds of malformed payload are intentional.
    titles = {"plain": "title", "numeric": "1" * 1200}
    valid = [
        (title, f"[{{{field}, {json.dumps(record(1, title))[1:]}]")
        for field in extra_fields
        for title in titles.values()
    ]
    malformed = [text[:-1] for _, text in valid] + [
        valid[2][1].replace('"]"', "1,"),
        valid[6][1].replace('n" :', 'x" :'),
    ]
    polls_df = make_polls_df(
        spark,
        *(
            make_poll(n, text)
            for n, text in enumerate([*(text for _, text in valid), *malformed])
        ),
    )
    shapes_df = payloads.classify_payloads(polls_df).orderBy("poll_id").select("shape")
    assert collect_rows(shapes_df) == [("ok",)] * len(valid) + [("malformed",)] * len(
        malformed
    )
    accepted_df = payloads.explode_accepted_records(
        payloads.validate_polls(polls_df)
    ).select("poll_id", "title")
    assert_same_rows(accepted_df, [(n, title) for n, (title, _) in enumerate(valid)])


def test_accepts_body_over_20_million_chars_without_truncation(spark):
    polls_df = make_polls_df(spark, make_poll(1, [record(1, body="~")]))
    polls_df = polls_df.withColumn(
        "payload", expr("replace(payload, '~', repeat('x', 20000001))")
    )
    assert collect_rows(payloads.classify_payloads(polls_df).select("shape")) == [
        ("ok",)
    ]
    assert collect_rows(
        payloads.validate_polls(polls_df).selectExpr("length(records[0].body)")
    ) == [(20_000_001,)]


def test_schema_drift_counts_poll_with_body_over_20_million_chars(spark):
    polls_df = make_polls_df(spark, make_poll(1, [record(1, body="~")]))
    polls_df = polls_df.withColumn(
        "payload", expr("replace(payload, '~', repeat('x', 20000001))")
    )
    expected = [
        ("id", "integer", 1),
        ("userId", "integer", 1),
        ("title", "string", 1),
        ("body", "string", 1),
    ]
    assert_same_rows(
        monitoring.schema_drift(polls_df).select("field", "json_type", "record_count"),
        expected,
    )


def test_quarantine_preserves_raw_invalid_records_and_is_idempotent(spark, store):
    fractional_id_json = '{"id":7.0,"userId":1,"title":"t"}'
    duplicate_json = json.dumps(record(2), separators=(",", ":"))
    poll = make_poll(
        1,
        f'[{json.dumps(record(1))},{fractional_id_json},"text",{duplicate_json},{duplicate_json}]',
    )
    for _ in range(2):
        assert (
            quarantine.quarantine_records(make_polls_df(spark, poll, poll), store) == 4
        )
    quarantined_df = store.read(quarantine.QUARANTINED_RECORDS).selectExpr(
        "pos", "element", "array_sort(problems.problem)"
    )
    assert sorted(collect_rows(quarantined_df)) == [
        (1, fractional_id_json, ["missing", "wrong_type"]),
        (2, '"text"', ["missing"] * 4),
        (3, duplicate_json, ["repeated"]),
        (4, duplicate_json, ["repeated"]),
    ]
