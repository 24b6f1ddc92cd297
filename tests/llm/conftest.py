"""Fixtures that locate the corpus and tokenizer vocabularies for the training-data tests."""

import os
from pathlib import Path

import pytest


def _path_from_env(env_var):
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return Path(os.environ[env_var])


@pytest.fixture(scope="session")
def corpus():
    return str(_path_from_env("TEST_DATA_DIR") / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_folder():
    return _path_from_env("TOKENIZER_DIR")
