"""The command line offers every report and writes a chosen one."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from quotacast import __main__ as cli
from quotacast import jobs


def test_every_job_is_a_command_choice():
    names = cli._reports()
    assert "regional_forecast" in names and "signal_ingest_stream" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_report_command_writes_json(sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="quotacast-cli-"), "regional")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "quotacast", "report", "regional_forecast", "--root", sf_small, "--out", out,
         "--format", "json", "--master", "local[2]"],
        cwd=repo, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".json") for name in os.listdir(out))
