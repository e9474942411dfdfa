"""The command line lists every named query."""

from __future__ import annotations

from wattline.__main__ import main
from wattline.catalog import QUERIES


def test_list_prints_every_query(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(QUERIES)
