"""Test the code examples in the README."""

import re
from pathlib import Path


def test_readme_examples_run(spark, sample_dir, tmp_path, capsys):
    readme = Path(__file__).parents[1] / "README.md"
    examples = re.findall(
        r"```python\n(.*?)```", readme.read_text(encoding="utf-8"), re.DOTALL
    )
    exec(
        "".join(examples),
        {"spark": spark, "data_dir": sample_dir, "model_dir": str(tmp_path)},
    )
    stdout = capsys.readouterr().out
    assert "f_statistic" in stdout and "n_positions" in stdout
