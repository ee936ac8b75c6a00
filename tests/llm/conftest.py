from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir) -> str:
    """Return the path to the sf0.1 sample, which has enough labeled data for training."""
    return str(Path(sample_dir).with_name("sf0.1"))
