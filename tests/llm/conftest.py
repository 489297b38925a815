"""The session and scratch folder of the other tests."""

from tests.conftest import spark, workdir

__all__ = ["spark", "workdir"]
