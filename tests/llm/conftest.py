"""Paths of tokenizer files for the tests of corpus operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_folder() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return folder
