"""Shared fixtures for the corpus operator tests."""

import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer


class _ExecutorUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "haulsight"
        ), f"an executor would have to import {module}"
        return super().find_class(module, name)


@pytest.fixture(autouse=True)
def executors_lack_the_library(monkeypatch):
    """Fail if deserializing a task would require haulsight to be installed on the executors."""
    dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        data = dumps(serializer, task)
        if not isinstance(task, Broadcast):
            _ExecutorUnpickler(io.BytesIO(data)).load()
        return data

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
