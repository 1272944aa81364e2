"""The corpus operators as programs load them: before a Spark session is started."""

import subprocess
import sys
from pathlib import Path


def test_operators_load_without_a_session():
    code = "import corpus_pipeline, salonspark.llm.runs"
    loaded = subprocess.run([sys.executable, "-c", code], cwd=Path(__file__).resolve().parents[2], capture_output=True, text=True, timeout=120)
    assert loaded.returncode == 0, loaded.stderr
