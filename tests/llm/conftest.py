"""Fixture for the larger sample corpus, which has enough labels to evaluate a classifier."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.1"))
