"""Arrays that tasks write once and map into memory, in the folder all executors share."""

from __future__ import annotations

import math
import os
import shutil
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


class SharedArrays:
    """Named arrays under a folder's path or URI.

    A folder on a mounted file system is mapped in place.  From any other
    store an array is fetched once per process, into a folder of its own.
    """

    def __init__(self, root: str):
        self.root = root
        self._fetched: str | None = None

    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.root) if "://" in self.root or self.root.startswith("file:") else (fs.LocalFileSystem(), self.root)

    def save(self, name: str, *arrays: np.ndarray) -> None:
        """Write some arrays as one file; a repeated task replaces it by the same content."""
        store, root = self._store()
        store.create_dir(root, recursive=True)
        unfinished = f"{root}/{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(unfinished) as file:
            for array in arrays:
                np.save(file, np.ascontiguousarray(array))
        store.move(unfinished, f"{root}/{name}.npy")

    def load(self, name: str) -> tuple[np.ndarray, ...]:
        """Map a file's arrays into memory; it doesn't stay open, however many are in use."""
        store, root = self._store()
        path = f"{root}/{name}.npy"
        if not isinstance(store, fs.LocalFileSystem):
            self._fetched = self._fetched or tempfile.mkdtemp(prefix="arrays-")
            local = os.path.join(self._fetched, f"{name}.npy")
            if not os.path.exists(local):
                with store.open_input_stream(path) as source, open(local, "wb") as file:
                    shutil.copyfileobj(source, file)
            path = local
        arrays = []
        with pa.memory_map(path) as file:
            while file.tell() < file.size():
                np.lib.format.read_magic(file)
                shape, _, kind = np.lib.format.read_array_header_1_0(file)
                arrays.append(np.frombuffer(file.read_buffer(math.prod(shape) * kind.itemsize), kind).reshape(shape))
        return tuple(arrays)
