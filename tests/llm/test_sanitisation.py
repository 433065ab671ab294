"""Tests for PII span detection and text redaction. All personal data here is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

from tests.llm.corpus import make_documents_df, edge_case_rows, random_text
from tests.support.brute_force import read_table_rows
from tests.support.frames import assert_same_rows, collect_rows
from wakeline.llm import queries
from wakeline.llm.sanitisation import RedactionPolicy, find_pii_spans, sanitise

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD_PATTERN = r"[^\W\d_]+"
FRAGMENTS = [
    "a@b.c",
    "_d",
    "@",
    ".",
    "-",
    " ",
    "+1",
    "0.0",
    "255",
    "256",
    "4242" * 4,
    "\n",
    "é",
    "🤖",
]


def expected_identifiers(text):
    """Yield (kind, start, end, normalised value) for each identifier, ordered by kind and start."""
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text) if re.search("[0-9@]", text) else ():
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn = sum(
                sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or kind == "ip"
                and max(map(int, match[0].split("."))) <= 255
            ):
                yield kind, *match.span(), (kind, match[0].lower())
            if kind == "card" and 16 <= len(digits) <= 19 and luhn % 10 == 0:
                yield kind, *match.span(), (kind, *digits)
            if kind == "phone" and 8 <= len(digits) <= 15:
                yield kind, *match.span(), (kind, *digits)


def expected_disclosure_spans(texts):
    """Return, for each text, the spans of the words that disclose one of its identifiers."""
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    candidates_by_doc = []
    for text in texts:
        tokens = [(*m.span(), m[0].lower()) for m in re.finditer(WORD_PATTERN, text)]
        tokens += [(start, end, word[:3] + "*") for start, end, word in tokens]
        identifiers = list(expected_identifiers(text))
        terms, entities = {term for *_, term in tokens}, {
            entity for *_, entity in identifiers
        }
        candidates_by_doc.append(
            [
                ((entity, term), (a, b))
                for entity in entities
                for a, b, term in tokens
                if not any(start <= a < b <= end for _, start, end, _ in identifiers)
            ]
        )
        term_counts.update(terms)
        entity_counts.update(entities)
        pair_counts.update((entity, term) for entity in entities for term in terms)

    def discloses(entity, term):
        information_content = math.log(len(texts) / entity_counts[entity])
        pmi = information_content + math.log(
            pair_counts[entity, term] / term_counts[term]
        )
        return pmi >= 0.9 * information_content

    return [
        sorted({span for pair, span in words if discloses(*pair)})
        for words in candidates_by_doc
    ]


def test_pii_counts_digests_and_spans_match_brute_force(spark, recorded):
    data_dir, expected = recorded, []
    ids, texts = zip(*[row[:2] for row in read_table_rows(data_dir, "documents")])
    for doc_id, text, term_spans in zip(ids, texts, expected_disclosure_spans(texts)):
        pii_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end, _ in expected_identifiers(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in pii_spans)
            for kind in REFERENCE_PATTERNS
        ]
        spans = ",".join(
            pii_spans + [f"term:{start}:{end}" for start, end in term_spans]
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(pii_spans).encode()).hexdigest(),
                spans,
            )
        )
    assert any("term" in row[-1] for row in expected)
    assert_same_rows(queries.personal_data(spark, data_dir), expected)


def test_adjacent_overlapping_and_long_spans_match_reference_patterns(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        "1 " * 100_000,
        "a@b" + ".c" * 50_000,
        "é x@y.z 1.2.3.4" * 5000,
        "001.2.3.0255 1.2.3.4.5",
    ]
    rows = [(n, text, "a") for n, text in enumerate(texts)] + edge_case_rows()
    actual = [
        (
            doc_id,
            sorted(
                (s["kind"], s["start"], s["end"]) for s in spans if s["kind"] != "term"
            ),
        )
        for doc_id, spans in collect_rows(
            find_pii_spans(make_documents_df(spark, rows))
        )
    ]
    expected = [
        (n, sorted(span[:3] for span in expected_identifiers(text or "")))
        for n, text, _ in rows
    ]
    assert {kind for _, spans in expected for kind, *_ in spans} == set(
        REFERENCE_PATTERNS
    )
    assert_same_rows(actual, expected)


def test_generalises_or_removes_disclosing_terms_and_keeps_common_terms(any_scale):
    padding, long_word = "🤖 " * 1500, "y" * 200_000
    redactions = {
        "Write to Marlowe Zyx at mz@example.org": "Write to mar* [REMOVED] at [EMAIL]",
        f"{padding}MZ@example.org (Zyx, Marlowe) {padding}": f"{padding}[EMAIL] ([REMOVED], mar*) {padding}",
        "Write to Once at once@example.org": "Write to Once at [EMAIL]",
        "+1 10.20.30.40 and 4242 4242 4242 4242.": "[PHONE] and [CARD].",
        f"{long_word} {'7' * 200_000} @ a@b.c": f"{long_word} {'7' * 200_000} @ [EMAIL]",
    }
    rows = [(n, f"Write to the market at {random_text(n, 1)}", "a") for n in range(200)]
    rows += [(None, text, "a") for text in redactions] + edge_case_rows()
    input_df = make_documents_df(any_scale, rows)
    sanitised_df = sanitise(input_df, RedactionPolicy(min_texts=2))
    assert sanitised_df.columns == input_df.columns
    expected = [
        (doc_id, redactions.get(text, text), *rest)
        for doc_id, text, *rest in collect_rows(input_df)
    ]
    assert_same_rows(sanitised_df, expected)


def test_counts_and_redacts_name_regardless_of_distance_from_email(any_scale):
    # The names and addresses are synthetic. Only one of ten texts has the two close together.
    filler = "the market " * 300
    redactions = {"Marlowe mz@example.org": "mar* [EMAIL]"}
    for n in range(9):
        redactions[f"Marlowe {filler}mz@example.org {filler}{n} MARLOWE"] = (
            f"mar* {filler}[EMAIL] {filler}{n} mar*"
        )
    redactions[f"Zyx {filler}zyx@example.org"] = f"[REMOVED] {filler}[EMAIL]"
    texts = [
        *redactions,
        "Marlowe without an address",
        *["the market example org"] * 200,
    ]
    sanitised_df = sanitise(
        make_documents_df(any_scale, [(n, text, "a") for n, text in enumerate(texts)])
    )
    expected = [(n, redactions.get(text, text)) for n, text in enumerate(texts)]
    assert_same_rows(sanitised_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_spans(spark):
    assert not collect_rows(find_pii_spans(make_documents_df(spark, [])))
