"""Test per-host boilerplate removal against hand-computed results."""

import pytest

from lodgewind.llm.quality_rules import apply_quality_rules
from tests.llm.texts import documents, generate_text

FOOTER = generate_text("footer", 40)


@pytest.fixture(scope="module")
def judged(spark):
    rows = [
        (n, f"Page {n * 7} of 99!\n{generate_text(n, 30)}\n\n{FOOTER}", "shop")
        for n in range(6)
    ]
    rows += [
        (10, f"{FOOTER.upper()}\n{generate_text(10, 12)}", "shop"),
        (11, f"{FOOTER}\n{generate_text(11, 12)}", "blog"),
        (12, None, None),
        (None, f"{generate_text(13, 20)}\npage 1 of 2", "shop"),
        (14, generate_text(14, 20), "shop"),
        (14, generate_text(14, 20), "shop"),
        (14, "too short", "shop"),
        (15, "\n".join(["page 1 of 2"] * 50_000), "shop"),
    ]
    rows += [(20 + n, generate_text("copied", 30), "shop") for n in range(20)]
    rows += [
        (50 + n, f"{generate_text(50 + n, 15)}\nno host here", None) for n in range(6)
    ]
    result = apply_quality_rules(
        documents(spark, rows, "kept", "host", "text_key")
    ).collect()
    assert len(result) == len(rows) and all(
        row.host == row.text_key == "extra" for row in result
    )
    return lambda doc_id: [row for row in result if row.doc_id == doc_id]


def test_removes_lines_shared_by_documents_on_same_host(judged):
    (row,) = judged(3)
    assert (row.text, row.removed_lines) == (f"{generate_text(3, 30)}\n", [0, 3])
    assert (row.n_words, row.remaining_words, row.kept) == (74, 30, True)
    assert judged(50)[0].text == generate_text(50, 15)


def test_rejects_mostly_boilerplate_document_only_on_affected_host(judged):
    (depleted_row,) = judged(10)
    assert (depleted_row.base_failed, depleted_row.depleted, depleted_row.kept) == (
        False,
        True,
        False,
    )
    assert [(row.removed_lines, row.kept) for row in judged(11)] == [([], True)]


def test_duplicate_documents_do_not_count_as_boilerplate(judged):
    assert [(row.text, row.kept) for row in judged(25)] == [
        (generate_text("copied", 30), True)
    ]


def test_edge_case_rows_are_evaluated_on_their_own_text(judged):
    assert [(row.text, row.n_words, row.kept) for row in judged(12)] == [
        (None, 0, False)
    ]
    assert [(row.text, row.kept) for row in judged(None)] == [
        (generate_text(13, 20), True)
    ]
    assert sorted(row.kept for row in judged(14)) == [False, True, True]
    assert [(row.text, row.n_dup_lines, row.kept) for row in judged(15)] == [
        ("", 49_999, False)
    ]


def test_boilerplate_threshold_does_not_scale_with_host_size(spark):
    shared_lines = (
        [FOOTER] * 36 + ["six pages have this"] * 6 + ["five pages have this"] * 5
    )
    rows = [
        (n, f"{generate_text(n, 12)}\n{line}", "portal")
        for n, line in enumerate(shared_lines)
    ]
    rows += [
        (n, generate_text(n, 12), "portal") for n in range(len(shared_lines), 8000)
    ]
    result = apply_quality_rules(documents(spark, rows)).filter(
        "size(removed_lines) > 0"
    )
    assert {row.doc_id: (row.text, row.depleted) for row in result.collect()} == {
        n: (generate_text(n, 12), n < 36) for n in range(42)
    }
