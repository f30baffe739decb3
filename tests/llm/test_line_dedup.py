import pytest

from shoptrail.llm.line_dedup import drop_common_lines
from tests.llm.support import table
from tests.support import assert_rows_equal

FOOTER = "all rights reserved"


@pytest.mark.usefixtures("as_if_large")
def test_keeps_common_lines_only_in_last_document(spark):
    long_text = "\n".join(f"{FOOTER}\nline {i}" for i in range(5000))
    cases = [
        (1, f"first\n \t{FOOTER.upper()}\r\n\nlast\n", "first\n\nlast\n", 5, 1),
        (2, f"{FOOTER}\n{FOOTER}", "", 2, 2),
        (3, long_text, long_text.replace(f"{FOOTER}\n", ""), 10_000, 5000),
        (3, "same id, other text", "same id, other text", 1, 0),
        (None, f"no id\n{FOOTER}", "no id", 2, 1),
        (9, f"{FOOTER}\n{FOOTER}", f"{FOOTER}\n{FOOTER}", 2, 0),
        (10, None, None, 1, 0),
        (11, "", "", 1, 0),
        # Duplicate rows count as a single document.
        *[(12, "a repeated row", "a repeated row", 1, 0)] * 3,
        (13, "a repeated row", "a repeated row", 1, 0),
        # min_length counts code points. Only A-Z is lowercased and only ASCII whitespace is trimmed.
        *[(i, "ééééééééé\nAééééééééé", "ééééééééé", 2, 1) for i in (20, 21)],
        (22, "ééééééééé\naééééééééé", "ééééééééé\naééééééééé", 2, 0),
        (19, "aÉéééééééé\naééééééééé\xa0", "aÉéééééééé\naééééééééé\xa0", 2, 0),
    ]
    docs = table(spark, [case[:2] for case in cases])
    actual = drop_common_lines(docs, min_documents=3, min_length=10)
    assert actual.columns == [*docs.columns, "n_dropped"]
    assert_rows_equal(
        actual.select("doc_id", "text", "n_lines", "n_dropped", "key", "_lines"),
        [(case[0], *case[2:], 7, 7) for case in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_common_lines(table(spark, [])), [])
