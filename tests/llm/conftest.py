"""Shared fixture for tests that need tokenizer vocabulary files."""

import os

import pytest


@pytest.fixture
def vocabularies():
    """Skip a test that needs the public tokenizer files if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the vocabulary files")
