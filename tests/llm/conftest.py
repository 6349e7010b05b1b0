"""Fixtures for the language-model data operators."""

from __future__ import annotations

import os

import pytest

from starmart.llm.shipping import send_code


@pytest.fixture(autouse=True)
def executors_have_code(request):
    if "spark" in request.fixturenames:
        send_code(request.getfixturevalue("spark"))


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder with the tokenizer files")
    return folder
