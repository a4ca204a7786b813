"""Test that the examples in the package README run against the current code."""

from __future__ import annotations

import re
from importlib.resources import files

from tests.support import data_folder


def test_readme_examples_run(spark, tmp_path):
    readme = files("covermill.llm").joinpath("README.md").read_text(encoding="utf-8")
    namespace = {
        "spark": spark,
        "data_dir": data_folder("sf0.001"),
        "output": str(tmp_path),
    }
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert max(row.length for row in namespace["sequences"].collect()) == 2048
    assert not namespace["cleaned"].where("n_dropped > 0").isEmpty()
