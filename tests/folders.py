"""Folders of the exported tables: TEST_DATA_DIR holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd``, a small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)
