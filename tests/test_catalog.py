"""The query catalog, its documentation and the SQL files stay in sync."""

import re
from pathlib import Path
from caretrail.queries.catalog import QUERIES


def test_documentation_lists_every_query():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", markdown, flags=re.MULTILINE) == list(QUERIES)
