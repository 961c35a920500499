"""A priority queue of tuple blocks that spills to disk when it exceeds a memory limit."""

import uuid
from collections import defaultdict, deque
from typing import NamedTuple, Self

import numpy as np
from pyarrow.fs import FileSystem

TUPLE_BYTES = 8


class SpillConfig(NamedTuple):
    """A queue's spill directory (path or URI) and memory limit in bytes."""

    folder: str
    memory_bytes: int


class _Extent(NamedTuple):
    path: str
    offset: int
    size: int


class SpillQueue:
    """A bucket queue of int32 pairs, with one FIFO bucket per priority.

    When the memory limit is exceeded, all in-memory blocks are spilled to one new file, bucket by
    bucket. File names are random so that task attempts never collide. Spill files are deleted
    when the ``with`` block exits.
    """

    def __init__(self, config: SpillConfig):
        self._spill = config
        self._lanes: dict[int, deque[np.ndarray | _Extent]] = defaultdict(deque)
        self._held_bytes = 0
        self._system: FileSystem | None = None
        self._files: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        while self._files:
            self._system.delete_file(self._files.pop())

    def holds(self, priority: int) -> bool:
        """Return whether any tuples are queued at ``priority``."""
        return bool(self._lanes[priority])

    def push(self, priority: int, tuples: np.ndarray, front: bool = False) -> None:
        """Append tuples to the bucket for ``priority``, or prepend them if ``front`` is set."""
        blocks = self._lanes[priority]
        (blocks.appendleft if front else blocks.append)(tuples.astype(np.int32))
        self._held_bytes += TUPLE_BYTES * len(tuples)
        if self._held_bytes > self._spill.memory_bytes:
            self._write_out()

    def pop(self, priority: int, count: int) -> np.ndarray:
        """Dequeue up to ``count`` tuples from the front of the bucket for ``priority``."""
        blocks = self._lanes[priority]
        popped = [np.empty((0, 2), np.int32)]
        while blocks and count > 0:
            block = blocks.popleft()
            if isinstance(block, _Extent):
                path, offset, size = block
                with self._system.open_input_file(path) as file:
                    data = file.read_at(min(size, TUPLE_BYTES * count), offset)
                if len(data) < size:
                    blocks.appendleft(
                        _Extent(path, offset + len(data), size - len(data))
                    )
                block = np.frombuffer(data, np.int32).reshape(-1, 2)
            else:
                if len(block) > count:
                    blocks.appendleft(block[count:])
                block = block[:count]
                self._held_bytes -= block.nbytes
            popped.append(block)
            count -= len(block)
        return np.concatenate(popped)

    def _write_out(self) -> None:
        self._system, spill_dir = FileSystem.from_uri(self._spill.folder)
        self._system.create_dir(spill_dir)
        path = f"{spill_dir}/{uuid.uuid4().hex}"
        with self._system.open_output_stream(path, buffer_size=2**20) as file:
            self._files.append(path)
            for blocks in self._lanes.values():
                for _ in range(len(blocks)):
                    block = blocks.popleft()
                    if isinstance(block, np.ndarray):
                        offset = file.tell()
                        file.write(block.tobytes())
                        if blocks and getattr(blocks[-1], "path", None) == path:
                            offset = blocks.pop().offset
                        block = _Extent(path, offset, file.tell() - offset)
                    blocks.append(block)
        self._held_bytes = 0
