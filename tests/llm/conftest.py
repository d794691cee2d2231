import pytest

from gridloom.llm import frames


@pytest.fixture
def as_at_scale(monkeypatch, no_broadcast):
    """Force the large-table code paths: disable broadcast joins and salt every repeated key."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 2)


@pytest.fixture(params=["broadcast", "salted"])
def either_plan(request):
    """Run a test once with broadcast joins and once with salted joins."""
    if request.param == "salted":
        request.getfixturevalue("as_at_scale")
