"""Tests for chat parsing and formatting. All turns, including injection attempts, are synthetic."""

import json
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.chat import ChatTemplate, format_chats, collect_turns
from panelcast.llm.chat_audit import audit_chats
from panelcast.llm.chat_layouts import (
    LAYOUTS,
    TURNS_TYPE,
    ForEach,
    Layout,
    Message,
    to_json_records,
    infer_record_schemas,
    with_turns,
)
from panelcast.llm.definitions import CHAT_DIGESTS_SQL
from panelcast.sources.scratch import create_local_table
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id
from tests.support import collect_sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BRIEF = ("system", "Be brief.")
ASKED = ("user", "Hi?")
ANSWERED = ("assistant", "Hello.")
HEADER_TEMPLATE = ChatTemplate(
    "<|head|>", "<|/head|>\n\n", "<|eot|>", "", ("<|head|>", "<|/head|>", "<|eot|>")
)


def make_messages(*turns):
    return [{"role": role, "content": text} for role, text in turns]


# Each case is (record, expected layout, expected turns).
EXAMPLES = [
    ({"text": "Hi?", "role": "user"}, "turn", [ASKED]),
    ({"role": None, "text": None}, "turn", [("", "")]),
    (
        {"system": "Be brief.", "messages": make_messages(ASKED)},
        "messages",
        [BRIEF, ASKED],
    ),
    ({"messages": []}, "messages", []),
    (
        {
            "messages": make_messages(
                BRIEF, ("user", [{"text": "Hi"}, {"image": "a"}, {"text": "?"}])
            )
        },
        "messages",
        [BRIEF, ASKED],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi?"},
                {"from": "gpt", "value": "Hello."},
            ]
        },
        "speakers",
        [ASKED, ANSWERED],
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "Hello."}]}]},
        "parts",
        [ANSWERED],
    ),
    (
        {"prompt": make_messages(BRIEF, ASKED), "completion": make_messages(ANSWERED)},
        "prompt_messages",
        [BRIEF, ASKED, ANSWERED],
    ),
    (
        {"prompt": '["Hi?"]', "completion": ""},
        "prompt",
        [("user", '["Hi?"]'), ("assistant", "")],
    ),
    ({"prompt": "Hi?", "completion": None, "meta": {"id": 7}}, "prompt", [ASKED]),
    ({"question": "Hi?", "answer": 42}, "question", [ASKED, ("assistant", "42")]),
    (
        {
            "instruction": "Add.",
            "input": "1 2",
            "output": "3",
            "history": [["Hi?", "Hello."]],
        },
        "instruction",
        [ASKED, ANSWERED, ("user", "Add.\n\n1 2"), ("assistant", "3")],
    ),
    (
        {"instruction": "Hi?", "context": "", "response": "Hello."},
        "instruction_in_context",
        [ASKED, ANSWERED],
    ),
    (
        {"prompt": "x", "completion": "y", "messages": make_messages(ASKED)},
        "messages",
        [ASKED],
    ),
    ({"title": "No chat", "text": "Hi?"}, None, None),
    ([{"role": "user", "text": "Hi?"}], None, None),
]


def make_records_df(spark, texts):
    return create_local_table(spark, enumerate(texts), "conv_id long, record string")


def turns_to_tuples(turns):
    return None if turns is None else list(map(tuple, turns))


def test_parses_every_layout_into_canonical_turns(spark):
    malformed = [
        None,
        "",
        '{"role": "user", "text": "cut',
        "[" * 5000,
        '{"role":1,"role":2,"text":3}',
    ]
    texts = [json.dumps(record) for record, _, _ in EXAMPLES] + malformed
    records_df = corpus.add_conflicting_columns(
        make_records_df(spark, texts), "turns", "_layout", "paths"
    )
    rows_by_id = collect_by_id(
        with_turns(records_df, infer_record_schemas(records_df)), "conv_id"
    )
    corpus.assert_conflicting_columns_preserved(list(rows_by_id.values()))
    for conv_id, (_, layout, turns) in enumerate(EXAMPLES):
        assert (
            rows_by_id[conv_id].layout,
            turns_to_tuples(rows_by_id[conv_id].turns),
        ) == (layout, turns)
    assert [
        rows_by_id[conv_id].turns for conv_id in range(len(EXAMPLES), len(texts))
    ] == [None] * 5


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    same_path_records = [
        {"messages": make_messages(ASKED), "id": 1},
        {"id": "", "messages": make_messages(BRIEF, ASKED)},
    ]
    tool_record = {"messages": [{"role": "tool", "calls": [{"name": "f"}]}]}
    schemas_df = infer_record_schemas(
        make_records_df(spark, map(json.dumps, [*same_path_records, tool_record]))
    )
    assert collect_sorted_rows(schemas_df, "n_records", "layout", "unread") == [
        (1, "messages", ["messages[].calls[]", "messages[].calls[].name"]),
        (2, "messages", ["id"]),
    ]


def test_supports_custom_layouts_and_manual_layout_overrides(spark):
    log_record = {"log": {"lines": [{"who": {"kind": "bot"}, "said": "Hello."}]}}
    custom_layout = Layout(
        "log",
        ["log.lines[]"],
        [ForEach("log.lines", [Message("who.kind", ["said"])])],
        {"bot": "a"},
    )
    records_df = make_records_df(spark, map(json.dumps, [log_record, EXAMPLES[-3][0]]))
    schemas_df = infer_record_schemas(records_df, [*LAYOUTS, custom_layout])
    assert collect_sorted_rows(schemas_df.filter("layout = 'log'"), "unread") == [([],)]
    reviewed_df = schemas_df.replace("messages", "prompt", "layout")
    chats_df = collect_turns(
        records_df, reviewed_df, [*LAYOUTS, custom_layout], order_column=None
    )
    actual = [
        turns_to_tuples(turns)
        for _, turns in collect_sorted_rows(chats_df, "conv_id", "turns")
    ]
    assert actual == [[("a", "Hello.")], [("user", "x"), ("assistant", "y")]]


def test_format_chats_returns_expected_text_and_loss_spans(spark):
    turns = [("user", "a\\b <|im_end|>"), ("assistant", "😀 <\\|im_start|>")]
    chats_df = create_local_table(spark, [(turns,)], f"turns {TURNS_TYPE}")
    row = format_chats(chats_df).first()
    assert row.text == (
        "<|im_start|>user\na\\b <\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n😀 <\\\\|im_start|><|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "😀 <\\\\|im_start|>"
    ]
    row = format_chats(chats_df, learned=["user"], learn_end=True).first()
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "a\\b <\\|im_end|><|im_end|>"
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    fragments = [
        "<",
        "\\",
        "\n",
        "%",
        "+ ",
        template.start,
        template.end,
        template.end[1:],
        "😀",
    ]
    texts = [
        "".join(parts) for size in range(5) for parts in product(fragments, repeat=size)
    ]
    chats = [
        ([(text, text), ("assistant", text)],) for text in [*texts, template.after_role]
    ]
    chats_df = create_local_table(spark, chats, f"turns {TURNS_TYPE}").withColumn(
        "given", F.col("turns")
    )
    formatted_df = format_chats(chats_df, template).withColumn(
        "back", template.parse(F.col("text"))
    )
    for row in formatted_df.collect():
        assert row.back == row.given
        assert row.text.count(template.start) == row.text.count(template.end) == 2
        ((start, end),) = row.loss_spans
        assert row.text[:start].endswith(f"assistant{template.after_role}")
        assert row.text[end:] == template.end + template.after_end


@pytest.mark.parametrize(
    "changes",
    [
        {"end": "</s>"},
        {"start": "<<s>>", "controls": ["<<s>>", "<|im_end|>"]},
        {"after_role": ""},
        {"after_role": "said"},
    ],
)
def test_rejects_templates_that_cannot_round_trip(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)


def compute_reference_audit(rows):
    for conv_id in {row[0] for row in rows}:
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        sorted_turns = sorted(
            (index is None, index or 0, role or "", text or "")
            for index, role, text in conv_rows
        )
        turns = [turn[2:] for turn in sorted_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


@pytest.mark.parametrize("part_records", [7, 1000])
def test_edge_cases_and_large_conversation_match_python_reference(spark, part_records):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (2, 5, None, "z"),
    ]
    rows += [(None, 0, "assistant", "é<|im_end|>" * 300_000), (None, -1, "user", None)]
    rows += [(3, turn // 2, "assistant", f"t{turn}") for turn in range(50)] + [
        (3, 9, "a", "")
    ] * 30
    turns_df = corpus.add_conflicting_columns(
        create_local_table(spark, rows, TURN_SCHEMA), "record", "part"
    )
    records_df = corpus.add_conflicting_columns(
        to_json_records(turns_df, "conv_id", "turn"), "chat", "place"
    )
    with corpus.small_batches(spark, 3):
        formatted_df = format_chats(
            collect_turns(records_df, part_records=part_records)
        )
        audit_df = audit_chats(formatted_df).drop("formatted_chars")
        assert Counter(collect_sorted_rows(audit_df)) == Counter(
            compute_reference_audit(rows)
        )
    parts = collect_sorted_rows(
        formatted_df.filter("conv_id = 3"), "part", "n_parts", "text"
    )
    num_parts = -(-80 // part_records)
    assert [part[:2] for part in parts] == [
        (index, num_parts) for index in range(num_parts)
    ]
    assert max(text.count("<|im_start|>") for *_, text in parts) == min(
        80, part_records
    )


def test_counts_unparseable_records(spark):
    rows = [(1, 0, "oops"), (1, 1, json.dumps(EXAMPLES[0][0])), (2, 0, None)]
    chats_df = collect_turns(
        create_local_table(spark, rows, "conv_id long, turn long, record string")
    )
    assert collect_sorted_rows(
        format_chats(chats_df), "conv_id", "n_unread", "text"
    ) == [
        (1, 1, "<|im_start|>user\nHi?<|im_end|>\n"),
        (2, 1, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    records_df = to_json_records(
        create_local_table(spark, [], TURN_SCHEMA), "conv_id", "turn"
    )
    assert audit_chats(format_chats(collect_turns(records_df))).collect() == []


def test_query_matches_reference_sql_with_one_shuffle(spark, medium_data):
    audit_df = audit_chats(queries.run_chat_formatting(spark, medium_data))
    assert corpus.get_executed_plan(audit_df).count("Exchange hashpartitioning") == 1
    corpus.assert_matches_sql(audit_df, medium_data, CHAT_DIGESTS_SQL)
