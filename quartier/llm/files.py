"""Binary files on any storage that Arrow can reach (local, HDFS, object stores)."""

from __future__ import annotations

from contextlib import contextmanager

from pyarrow import fs
from pyspark import TaskContext


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it."""
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(path: str):
    """A stream for a file that appears under its name only when it is complete.

    Each task attempt writes under a name of its own, so a repeated or
    speculative attempt replaces the file by an equal one.
    """
    system, name = locate(path)
    folder, _, last = name.rpartition("/")
    context = TaskContext.get()
    attempt = context.taskAttemptId() if context else 0
    unfinished = f"{folder}/_{last}.{attempt}"
    system.create_dir(folder, recursive=True)
    with system.open_output_stream(unfinished, compression=None) as out:
        yield out
    system.move(unfinished, name)
