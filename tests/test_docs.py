"""Test that the documentation lists every query."""

from pathlib import Path

from nightreel.queries.index import QUERIES


def test_docs_list_every_query_with_its_docstring():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    expected_rows = [
        f"| `{name}` | {query.__doc__} |" for name, query in QUERIES.items()
    ]
    assert [row for row in expected_rows if row not in docs_text] == []
