"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from covermill.catalog import get_job_registry, get_query_registry
from tests.support import data_folder

ROOT = Path(__file__).parent.parent


def test_catalog_lists_every_job_and_query():
    text = (ROOT / "docs" / "catalog.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == {
        *get_job_registry(),
        *get_query_registry(),
    }


def test_readme_examples_run(spark, tmp_path):
    text = (ROOT / "README.md").read_text(encoding="utf-8")
    namespace = {
        "spark": spark,
        "data_dir": data_folder("sf0.001"),
        "output": str(tmp_path),
    }
    for example in re.findall(r"```python\n(.*?)```", text, re.DOTALL):
        exec(example, namespace)
    assert not namespace["report"].where("title = '0. too fast'").isEmpty()
    assert not namespace["prices"].where("ok").isEmpty()
