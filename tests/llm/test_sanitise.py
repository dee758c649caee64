"""Tests for PII redaction against a pure Python reference. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import product
from unittest import mock

import pytest
import regex

from tercet.llm import corpus, jobs
from tercet.llm.sanitise import RedactionPolicy, find_disclosures, sanitise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_tuples

# Conventional forms of the regexes, without the backtracking guards that keep matching linear-time.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPAN_KINDS = [*PATTERNS, "term"]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def base_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sort_spans(
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    )


def sort_spans(spans):
    return sorted(spans, key=lambda span: (span[1], SPAN_KINDS.index(span[0])))


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)


def reference_spans(texts, policy=RedactionPolicy()):
    """Yield the expected ``(kind, start, end, replacement)`` spans for each text."""

    def get_term_forms(term):
        return term, term[: min(len(term) // 2, 3)] + "*"

    texts = [text or "" for text in texts]
    spans_by_doc = list(map(base_spans, texts))
    words_by_doc = [list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)) for text in texts]
    term_docs = Counter()
    entity_docs = Counter()
    pair_docs = Counter()
    pair_texts = defaultdict(set)
    for text, entity_spans, words in zip(
        texts, spans_by_doc, words_by_doc, strict=True
    ):
        entities = {text[start:end] for _, start, end in entity_spans}
        terms = {form for word in words for form in get_term_forms(word[0].lower())}
        pair_docs.update(product(entities, terms))
        for pair in product(entities, terms):
            pair_texts[pair].add(text)
        entity_docs.update(entities)
        term_docs.update(terms)
    unsafe_terms = set()
    for (entity, term), pair_count in pair_docs.items():
        entity_bits = math.log2(len(texts) / entity_docs[entity])
        disclosed_bits = entity_bits + math.log2(pair_count / term_docs[term])
        support = len(pair_texts[entity, term])
        if (
            support >= policy.min_documents
            and disclosed_bits > 0
            and disclosed_bits >= policy.threshold * entity_bits
        ):
            unsafe_terms.add(term)
    for entity_spans, words in zip(spans_by_doc, words_by_doc, strict=True):
        spans = [(*span, f"[{span[0].upper()}]") for span in entity_spans]
        for word in words:
            term, generalised = get_term_forms(word[0].lower())
            if term in unsafe_terms and not any(
                start <= word.start() and word.end() <= end
                for _, start, end in entity_spans
            ):
                spans.append(
                    (
                        "term",
                        *word.span(),
                        "[REDACTED]" if generalised in unsafe_terms else generalised,
                    )
                )
        yield sort_spans(spans)


def run_sanitise(spark, texts, policy=RedactionPolicy()):
    result = collect_tuples(
        sanitise(documents(spark, enumerate(texts)), policy).orderBy("doc_id")
    )
    return [text for _, text, _ in result], [
        [tuple(span.values()) for span in spans] for *_, spans in result
    ]


def test_sample_corpus_matches_reference_without_python_udfs(
    spark, sample_dir, sample_texts
):
    expected = []
    for doc_id, spans in zip(
        sample_texts, reference_spans(sample_texts.values()), strict=True
    ):
        counts, formatted_base_spans = Counter(span[0] for span in spans), format_spans(
            span for span in spans if span[0] != "term"
        )
        digest = hashlib.sha256(formatted_base_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *(counts[kind] for kind in PATTERNS),
                digest,
                format_spans(spans),
                counts["term"],
            )
        )
    with mock.patch.object(
        corpus, "checkpoint", wraps=corpus.checkpoint
    ) as checkpoint_spy:
        report_df = jobs.personal_data_report(spark, sample_dir)
    assert_rows_equal(report_df.drop("sanitised_sha256"), expected)
    plans = [
        get_physical_plan(report_df),
        *(get_physical_plan(call.args[0]) for call in checkpoint_spy.call_args_list),
    ]
    assert len(plans) > 1 and not any(
        re.search("Python|Arrow|Pandas", plan) for plan in plans
    )


def test_base_spans_match_reference_patterns_on_fuzzed_text(spark):
    fragments = [
        *"019.-+ @()a_é😀\n",
        "..",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+33 1 23",
        "a@b.c",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "a@b.c@d.e",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000000001.2.3.4",
        "1.2.3.99999999999",
        "0" * 20,
    ]
    _, actual_spans = run_sanitise(spark, texts, RedactionPolicy(min_documents=10**6))
    assert [[span[:3] for span in spans] for spans in actual_spans] == list(
        map(base_spans, texts)
    )
    assert {span[0] for spans in actual_spans for span in spans} == set(PATTERNS)


def test_identifying_terms_are_generalised_or_redacted(spark):
    texts = [
        "Ask Marwenna of Zyxwick at mq@a.example",
        "😀 ask MARWENNA at mq@a.example, Zyxwick",
        "ask Martin of at",
    ]
    assert run_sanitise(spark, texts)[0] == [
        "Ask mar* of [REDACTED] at [EMAIL]",
        "😀 ask mar* at [EMAIL], [REDACTED]",
        "ask Martin of at",
    ]
    disclosures_df = find_disclosures(documents(spark, enumerate(texts))).where(
        "term = 'marwenna'"
    )
    bits = math.log2(3 / 2)
    assert_rows_equal(
        disclosures_df.select(
            "pair_docs", "term_docs", "entity_bits", "disclosed_bits"
        ),
        [(2, 2, bits, bits)],
    )


@pytest.mark.parametrize("distance", [17, 5000])
def test_masks_name_regardless_of_distance_from_email(spark, distance):
    filler = " ".join(f"word{i}" for i in range(distance))
    texts = ["Marwenna: mq@a.example", f"Marwenna, {filler} mq@a.example", "Martin"]
    assert run_sanitise(spark, texts)[0] == [
        "mar*: [EMAIL]",
        f"mar*, {filler} [EMAIL]",
        "Martin",
    ]


def test_single_mention_without_entity_does_not_prevent_masking(spark):
    unrelated_texts = [f"Martin n{i}" for i in range(1000)]
    texts = [f"n{i} Marwenna +33 1 23 45 67 89" for i in range(999)] + [
        "Marwenna",
        *unrelated_texts,
    ]
    assert run_sanitise(spark, texts)[0] == [
        f"n{i} mar* [PHONE]" for i in range(999)
    ] + ["mar*", *unrelated_texts]


def test_duplicate_texts_do_not_trigger_redaction_in_clean_documents(spark):
    clean_texts = ["a quince tart", *(f"note {i}" for i in range(500))]
    texts = ["quince jam from mq@a.example"] * 3 + clean_texts
    assert (
        run_sanitise(spark, texts)[0] == ["quince jam from [EMAIL]"] * 3 + clean_texts
    )


@pytest.mark.parametrize(
    "policy",
    [
        RedactionPolicy(threshold=1),
        RedactionPolicy(),
        RedactionPolicy(threshold=0.5, min_documents=3),
    ],
    ids=["all", "most", "half"],
)
def test_disclosures_match_reference_with_skewed_entity(spark, like_a_cluster, policy):
    rng = random.Random(1)
    words = generate_text(0, 150).split()
    contacts = [
        f"{generate_text(seed, 1)} {seed}@a.example" for seed in range(1, 30)
    ] + ["Hostmaster 10.0.0.1"] * 30
    mentions = [
        *contacts,
        *(contact.split()[0] for contact in contacts[:10]),
        *[""] * 30,
    ]
    texts = [
        f"{' '.join(rng.choices(words, k=20))} {rng.choice(mentions)} {rng.choice(words)}"
        for _ in range(500)
    ]
    texts += texts[:40] * 2
    _, actual_spans = run_sanitise(spark, texts, policy)
    assert actual_spans == list(reference_spans(texts, policy))
    assert any(
        span[0] == "term" for spans in actual_spans for span in spans
    ) and not all(actual_spans)


def test_overlapping_spans_share_one_replacement(spark):
    texts, spans = run_sanitise(spark, ["at 1.2.3.4@a.example or +1.22.33.44 55."])
    assert texts == ["at [EMAIL] or [PHONE]."]
    assert format_spans(spans[0]) == "email:3:20,ip:3:10,phone:24:38,ip:25:35"


def test_scans_long_words_numbers_and_lists_without_truncation(spark):
    many_emails = " ".join(f"é{i}@a.example" for i in range(5000))
    texts = [
        "a" * 300_000 + " @ b@a.example",
        "1 " * 100_000 + "x 10.0.0.1",
        f"c@a{'.b' * 50_000}",
        many_emails,
    ]
    expected = [
        "a" * 300_000 + " @ [EMAIL]",
        "1 " * 100_000 + "x [IP]",
        "[EMAIL]",
        " ".join(["é[EMAIL]"] * 5000),
    ]
    assert run_sanitise(spark, texts)[0] == expected


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (3, "same id"),
        (None, "no id"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "key", "spans_key", "spans_swaps", "spans"
    )
    assert_rows_equal(
        sanitise(docs_df),
        [(*row, "key", "spans_key", "spans_swaps", []) for row in rows],
    )
    assert sanitise(documents(spark, [])).count() == 0
