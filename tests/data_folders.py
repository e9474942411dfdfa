"""Where the sample tables lie: ``TEST_DATA_DIR`` names the folder of ``sf0.001``, ``sf0.01`` and ``sf0.1``."""

from __future__ import annotations

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
