"""Helpers for stream tests: a table cut into ordered files, and stream runs on them."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq


def split_table(src: str, parts: int) -> list[str]:
    """Cut a Parquet table into ``parts`` files, keeping row order, with increasing
    modification times (the file stream source takes files in that order)."""
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i * 60, 1_000_000 + i * 60))
        paths.append(path)
    return paths


def staged(paths: list[str], upto: int) -> str:
    """A folder holding the first ``upto`` files (hard links), as a source seen so far."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in paths[:upto]:
        link = os.path.join(folder, os.path.basename(p))
        os.link(p, link)
    return folder


def grow(folder: str, paths: list[str], upto: int) -> None:
    """Add the next files of ``paths`` to a staged folder."""
    for p in paths[:upto]:
        link = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(link):
            os.link(p, link)
