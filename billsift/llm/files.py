"""Direct file I/O from tasks, on any file system that PyArrow supports."""

import os
import posixpath
import re
import uuid
from collections.abc import Mapping
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a file system and the path within it."""
    if urlparse(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", uri))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays to one Arrow file. The write is atomic, so retries are safe."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as out, pa.ipc.new_file(
        out, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def load_arrays(uri: str) -> dict[str, np.ndarray]:
    """Load a file from ``write_arrays``, memory-mapped if local and read into memory otherwise."""
    filesystem, path = resolve_filesystem(uri)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with opener(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
