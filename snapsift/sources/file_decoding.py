"""Decode raw files into text blocks inside a Spark task, since Spark has no built-in gzip function."""

import gzip
import io
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle

BLOCKS_SCHEMA = "file_path string, block string, damage string"

# Serialize this module with the query plan so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _blocks(path: str, content: bytes, characters: int) -> Iterator[str]:
    """Yield blocks of complete lines, with line endings normalized to LF."""
    byte_stream = io.BytesIO(content)
    reader = io.TextIOWrapper(
        gzip.GzipFile(fileobj=byte_stream) if path.endswith(".gz") else byte_stream,
        encoding="utf-8",
    )
    prefix = reader.read(1).removeprefix("\N{BYTE ORDER MARK}")
    while block := prefix + reader.read(characters) + reader.readline():
        yield block.removesuffix("\n")
        prefix = ""


def _read_validated_blocks(
    read_blocks: Callable[[], Iterator[str]], held_characters: int
) -> Iterator[tuple[str | None, ...]]:
    """Yield ``(block, None)`` for each block of a valid file, or a single ``(None, error_code)`` for a corrupt one.

    The whole file is validated before any block is emitted. A file too large to buffer decompressed is read twice.
    """
    buffered_blocks, n_chars = [], 0
    try:
        for block in read_blocks():
            n_chars += len(block)
            if n_chars <= held_characters:
                buffered_blocks.append(block)
    except UnicodeDecodeError:
        yield None, "not_utf8"
    except (gzip.BadGzipFile, EOFError, zlib.error):
        yield None, "broken_gzip"
    else:
        for block in buffered_blocks if n_chars <= held_characters else read_blocks():
            yield block, None


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(column, pa.string()) for column in zip(*rows, strict=True)]
    return pa.record_batch(columns, names=["file_path", "block", "damage"])


def decode_batches(
    batches: Iterable[pa.RecordBatch],
    block_characters: int = 1 << 18,
    held_characters: int = 1 << 25,
) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``(file_path, file_bytes)`` into size-bounded batches matching ``BLOCKS_SCHEMA``."""
    for batch in batches:
        rows, n_chars = [], 0
        for path, content in zip(
            batch["file_path"].to_pylist(), batch["file_bytes"], strict=True
        ):
            read_blocks = partial(_blocks, path, content.as_py(), block_characters)
            for block, error_code in _read_validated_blocks(
                read_blocks, held_characters
            ):
                rows.append((path, block, error_code))
                n_chars += len(block or "")
                if n_chars > held_characters:
                    yield _to_record_batch(rows)
                    rows, n_chars = [], 0
        if rows:
            yield _to_record_batch(rows)
