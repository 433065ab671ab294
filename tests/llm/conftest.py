"""Fixtures that exercise large-scale code paths with small inputs."""

import pytest

from wakeline.llm import archive, embeddings, near_duplicates
from wakeline.plans import joins


@pytest.fixture
def at_scale(many_partitions, monkeypatch):
    """Spark session with broadcast joins disabled and size limits lowered to force sharding."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(archive, "RECORDS_PER_LANE", 3)
    monkeypatch.setattr(embeddings, "CELL_COMPONENTS", 1000)
    monkeypatch.setattr(near_duplicates, "SHARD_SKETCHES", 16)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 100_000)
    return many_partitions


@pytest.fixture(params=["spark", "at_scale"])
def any_scale(request):
    """Parametrize a test over the default and large-scale session configurations."""
    return request.getfixturevalue(request.param)
