"""Python workers that Spark starts must find the library wherever pytest runs."""

import os
from pathlib import Path

os.environ["PYTHONPATH"] = os.pathsep.join(
    x for x in (str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")) if x)
