"""Test PII detection against Python regular expressions, and redaction of disclosing terms on a hand-built corpus.

All names, addresses and numbers are synthetic test data.
"""

import hashlib
import re
from random import Random

from tests.builders import read_rows
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    make_df,
    collect_and_check_passthrough,
    with_conflicting_columns,
)
from touchline.llm.queries import personal_data
from touchline.llm.sanitisation import DisclosurePolicy, EntityKind, sanitise


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_result(doc_id: int | None, text: str | None) -> tuple:
    spans_by_kind = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans_by_kind),
        hashlib.sha256(",".join(sum(spans_by_kind, [])).encode()).hexdigest(),
    )


def test_detected_entities_match_reference_regexes(
    spark, small_dir, tmp_path, only_native_steps
):
    rng = Random(1)
    fragments = [
        *"@.. -+()_a7\n😀é",
        "x@y.z",
        "1.2.3.4",
        "256",
        "0000255",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [None, "", "a@b.c_d@e.f", "9" * 400 + ".1.1.1"]
    texts += [row["text"] for row in read_rows(small_dir, "documents")]
    rows = [*enumerate(texts), (None, "x@y.z"), (3, texts[3])]
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = personal_data(spark, str(tmp_path))
    result.explain()
    assert_same_rows(
        result.drop("spans", "sanitised_text"), [reference_result(*row) for row in rows]
    )


def test_terms_are_generalised_according_to_disclosure_risk(spark, no_broadcasts):
    # "Quorvath" and its stems occur only with this address. So does "Marlowby", but other documents share its stem "marl".
    pii_texts = [
        f"Write to Quorvath of Marlowby at q@example.org about {topic}"
        for topic in ("tea", "ink", "oak")
    ]
    distant_term_text = "q@example.org " + "and so on " * 9 + "Marlowby"
    clean_texts = [
        f"Write to the marlin of lake {n} at dawn about tea, ink and oak and so on"
        for n in range(60)
    ]
    duplicates = ["Zyxel is lone@example.org"] * 3
    docs = with_conflicting_columns(
        make_df(
            spark, enumerate([*pii_texts, distant_term_text, *duplicates, *clean_texts])
        ),
        "spans",
    )
    result = {
        row["doc_id"]: row for row in collect_and_check_passthrough(sanitise(docs))
    }

    assert (
        result[0]["sanitised_text"]
        == "Write to [REMOVED] of marl* at [EMAIL] about tea"
    )
    spans = [(span["kind"], span["start"], span["stop"]) for span in result[0]["spans"]]
    assert spans == [("removed", 9, 17), ("generalised", 21, 29), ("email", 33, 46)]
    assert result[3]["sanitised_text"] == distant_term_text.replace(
        "q@example.org", "[EMAIL]"
    ).replace("Marlowby", "marl*")
    assert result[4]["sanitised_text"] == "Zyxel is [EMAIL]"
    assert all(
        result[n]["sanitised_text"] == result[n]["text"] and not result[n]["spans"]
        for n in range(7, 67)
    )


def test_redacts_name_far_from_its_email_address(spark):
    filler = "and so on " * 20
    pii_texts = [f"Quorvath {filler}q@example.org {n}" for n in range(2)]
    result = sanitise(
        make_df(spark, enumerate([*pii_texts, *(f"{filler}{n}" for n in range(30))]))
    ).filter("doc_id < 2")
    assert_same_rows(
        result.select("sanitised_text"),
        [(f"[REMOVED] {filler}[EMAIL] {n}",) for n in range(2)],
    )


def test_supports_custom_entity_kinds(spark):
    sensitive_texts = [
        f"Florpox needs Zantrel, said {name}. ZANTREL!" for name in ("Ann", "Bob", "Cy")
    ]
    clean_texts = [
        f"A plant needs water, said Ann, Bob and Cy on day {n}." for n in range(20)
    ]
    kinds = [EntityKind("illness", r"(?i)\bflorpox\b")]
    policy = DisclosurePolicy(stem_lengths=())
    result = (
        sanitise(
            make_df(spark, enumerate(sensitive_texts + clean_texts)), kinds, policy
        )
        .filter("doc_id = 0")
        .first()
    )
    assert result.sanitised_text == "[ILLNESS] needs [REMOVED], said Ann. [REMOVED]!"


def test_handles_nulls_overlapping_entities_and_long_texts(spark):
    expected = {
        None: None,
        "": "",
        "call +10.20.30.40 now": "call [PHONE] now",
        "a@1.2.3.4 111 1111 1111 1111": "[EMAIL][CARD]",
        "1" * 200_000: "1" * 200_000,
        "a" * 200_000 + " b@" + "c." * 50_000 + "d": "a" * 200_000 + " [EMAIL]",
        "é😀 u@v.w " * 20_000: "é😀 [EMAIL] " * 20_000,
    }
    assert_same_rows(
        sanitise(make_df(spark, enumerate(expected))).select("text", "sanitised_text"),
        expected.items(),
    )
