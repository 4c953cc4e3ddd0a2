"""Fixtures for the corpus tests."""

import pytest

from marketframe.operators.joins import MAX_BROADCAST_BYTES_KEY


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcasting of lookup tables by setting the size threshold to zero."""
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, "0")
    yield
    spark.conf.unset(MAX_BROADCAST_BYTES_KEY)
