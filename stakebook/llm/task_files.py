"""Direct file I/O from Spark tasks, for formats that Spark has no writer for.

Each task attempt writes to a unique file name and emits that name as a row. Spark commits those rows as a manifest,
and readers open only the files it lists, so output from lost, failed or duplicate attempts is ignored.
"""

import posixpath
import uuid
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext


def unique_file_name(suffix: str) -> str:
    """Generate a file name that is unique across tasks and attempts."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing at a fully qualified `path`, including its scheme."""
    file_system, fs_path = _resolve_filesystem(path)
    file_system.create_dir(posixpath.dirname(fs_path))
    return file_system.open_output_stream(
        fs_path, compression=None, buffer_size=1 << 20
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )
