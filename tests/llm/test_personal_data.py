"""Test validated PII spans against a Python regex reference, and the additional spans found by bootstrapping.

Every address, number and credential in this file is synthetic.
"""

import random
import re

from pyspark.sql.functions import col

from firstbell.llm import jobs, personal_data, steps
from firstbell.llm.personal_data import (
    DISCOVERED_KIND,
    BootstrapConfig,
    find_personal_data,
    redact_spans,
)
from tests.llm.support import (
    assert_columns_unchanged,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    sha256,
    table,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, load


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_valid_pii_spans(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
    )
    spans = (
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def collect_discovered_values(spark, texts: list[str], *args) -> set[str]:
    rows = collect_sorted_by_id(
        find_personal_data(create_documents_df(spark, enumerate(texts)), *args)
    )
    return {
        row["text"][span["start"] : span["end"]]
        for row in rows
        for span in row["spans"]
        if span["kind"] == DISCOVERED_KIND
    }


def embed_in_context(context_word: str, values: list[str]) -> list[str]:
    return [
        "{} {} {} {} {}".format(
            generate_words((context_word, value), 1)[0],
            context_word,
            value,
            *generate_words((value, context_word), 2),
        )
        for value in values
    ]


def test_sample_matches_regex_reference_without_python_udfs(
    spark, data_dir, monkeypatch
):
    plans = []
    original_write_and_read = steps.write_and_read
    original_checkpoint = personal_data.checkpoint
    monkeypatch.setattr(
        steps,
        "write_and_read",
        lambda df, path: plans.append(get_executed_plan(df))
        or original_write_and_read(df, path),
    )
    monkeypatch.setattr(
        personal_data,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    result_df = jobs.personal_data_spans(spark, data_dir)
    assert len(plans) > 3 and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_executed_plan(result_df) + str(plans),
    )

    text_by_id = {row["doc_id"]: row["text"] for row in load(data_dir, "documents")}
    rows = collect_sorted_by_id(result_df)
    assert len(rows) == len(text_by_id) and any(row["n_discovered"] for row in rows)
    for row in rows:
        spans = find_valid_pii_spans(text_by_id[row["doc_id"]])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(serialised_spans))
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith(DISCOVERED_KIND)
        ] == serialised_spans
        assert [row[f"n_{kind}"] for kind in PII_RULES] == [
            sum(span[0] == kind for span in spans) for kind in PII_RULES
        ]


def test_random_fragments_match_regex_reference_and_are_redacted(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        ".",
        "-",
        " ",
        " ",
        "+1",
        "(",
        ")",
        "255",
        "256",
        "007",
        "1.2",
        "4111 1111 1111 1111",
        "@",
    ]
    fragments += [
        "𝄞",
        "é",
        "\n",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "555-0100",
        "10.0.0.1",
        "000000",
        "9" * 12,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    spans_df = find_personal_data(create_documents_df(spark, enumerate(texts)))
    for row in collect_sorted_by_id(
        spans_df.withColumn("clean", redact_spans(col("text"), col("spans")))
    ):
        spans = [tuple(span.values()) for span in row["spans"]]
        assert [
            span for span in spans if span[0] != DISCOVERED_KIND
        ] == find_valid_pii_spans(row["text"])
        expected, cursor = "", 0
        for kind, start, end in spans:
            expected += (
                f"{row['text'][cursor:start]}[{kind.upper()}]"
                if start >= cursor
                else ""
            )
            cursor = max(cursor, end)
        assert row["clean"] == expected + row["text"][cursor:]


def test_bootstrapping_propagates_confidence_from_seeds_to_new_identifiers(spark):
    phones = [f"+1 202 555 01{n:02}" for n in range(99)]
    local_phones = [f"555-01{n:02}" for n in range(14)]
    texts = [
        *embed_in_context("call", [*phones, *local_phones]),
        *embed_in_context("fax:", [*local_phones, "X-77123"]),
        *embed_in_context(
            "on", [phones[0], *(f"2024-03-{day}" for day in range(10, 30))]
        ),
        *embed_in_context("lucky", [phones[1], "SKU-99881"]) * 50,
    ]
    assert collect_discovered_values(
        spark, texts, None, BootstrapConfig(min_confidence=0.65, max_iterations=1)
    ) == set(local_phones)
    assert collect_discovered_values(
        spark, texts, None, BootstrapConfig(min_confidence=0.65)
    ) == {*local_phones, "X-77123"}


def test_credentials_and_user_supplied_entities_are_used_as_seeds(spark):
    badges = [f"EMP-{n:05}" for n in range(12)]
    texts = [
        *embed_in_context("badge", badges),
        'API_KEY = "abc123xyz"',
        "leaked abc123xyz.",
        "part 987654 of it",
    ]
    seeds_df = table(
        spark, "value string", [(None,), *((badge,) for badge in badges[1:])]
    )
    assert collect_discovered_values(spark, texts, seeds_df) == {*badges, "abc123xyz"}


def test_edge_case_rows(spark):
    rows = [
        (None, "a@example.org"),
        (1, None),
        (2, ""),
        *[(3, "x 192.0.2.1")] * 2,
        (4, "b" * 500_000 + " @"),
    ]
    rows += [
        (5, "1 " * 200_000),
        (6, "é a@example.org " * 30_000),
        (7, "none"),
        (7, "+1 202 555 0100"),
    ]
    spans_df = find_personal_data(
        add_conflicting_columns(create_documents_df(spark, rows), "spans")
    )
    result = collect_sorted_by_id(
        spans_df.withColumn("text", redact_spans(col("text"), col("spans")))
    )
    assert [len(row["spans"]) for row in result[:8]] == [1, 0, 0, 1, 1, 0, 0, 30_000]
    assert [row["text"] for row in result[:5]] == [
        "[EMAIL]",
        None,
        "",
        "x [IP]",
        "x [IP]",
    ]
    assert {row["text"] for row in result[7:]} == {
        "é [EMAIL] " * 30_000,
        "none",
        "[PHONE]",
    }
    assert_columns_unchanged(result)
    assert (
        collect_sorted_by_id(find_personal_data(create_documents_df(spark, []))) == []
    )
