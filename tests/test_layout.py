"""The library and its tests stand alone: they never import the entry module or check helpers."""

import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent
FORBIDDEN = ("import _checks", "from _checks", "spark_entry")


def test_no_imports_of_entry_or_checks():
    for folder in ("larder", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            if path.name == pathlib.Path(__file__).name:
                continue
            text = path.read_text()
            for needle in FORBIDDEN:
                assert needle not in text, (path, needle)
