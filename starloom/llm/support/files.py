"""Direct file I/O from tasks, by URI, on storage shared by all executors."""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem

from starloom.errors import ConfigurationError

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise ConfigurationError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return Path(folder, name)


def exists(uri: str) -> bool:
    """Return whether a file exists at `uri`."""
    fs, path = _resolve_uri(uri)
    return fs.get_file_info(path).type == FileType.File


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


def map_file(uri: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if it is on the local filesystem and read into memory otherwise."""
    fs, path = _resolve_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    ) as file:
        return file.read_buffer()


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    fs, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        yield file
    fs.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a scheme for S3, while Arrow expects s3.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
