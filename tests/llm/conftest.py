import pytest

from fareline.operators import joins


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch) -> None:
    """Run a test with both join strategies: broadcast, and the salted join used for tables too large to broadcast."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
