"""The session and data folders that the other tests use."""

from tests.conftest import sf001, spark

__all__ = ["sf001", "spark"]
