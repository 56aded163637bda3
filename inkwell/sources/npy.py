"""Per-class ``.npy`` bitmap files: header checks, copies and row-range scans.

Two layers:

* Column expressions over a header text (as listed in a file catalogue),
  so a whole listing is validated by one Spark projection.
* Helpers for real files: judge a file by its first bytes, decode whole
  contents, and read or write row ranges of files in mounted folders. They
  run inside ``mapInPandas`` so the driver never touches file contents.
"""

from __future__ import annotations

import io
import os

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed header block the size check assumes: magic, version, length
# field and the padded header dict.
HEADER_BYTES = 128
IMAGE_WIDTH = 784

# First bytes of a file that hold its header.
HEAD_BYTES = 1024

_DESCR = r"'descr'\s*:\s*'([^']*)'"
_SHAPE = r"'shape'\s*:\s*\(([^)]*)\)"
# Any type but objects, also with a unit as in '<M8[ns]'.
_DTYPE = r"^[<>|=]?[a-zA-NP-Z][0-9]*(\[[^\]]*\])?$"


def header_fields(header: Column) -> dict[str, Column]:
    """``descr``, ``dims`` (array<string>) and ``parses`` from a header text."""
    descr = F.regexp_extract(header, _DESCR, 1)
    shape_text = F.regexp_extract(header, _SHAPE, 1)
    dims = F.filter(F.transform(F.split(shape_text, ","), lambda d: F.trim(d)), lambda d: d != "")
    parses = (header.isNotNull() & header.rlike(r"^\s*\{.*\}\s*$")
              & header.rlike(_DESCR) & header.rlike(_SHAPE))
    return {"descr": descr, "dims": dims, "parses": F.coalesce(parses, F.lit(False))}


def header_verdict(header: Column, size_bytes: Column, width: int = IMAGE_WIDTH) -> Column:
    """struct<valid boolean, rows bigint, reason string> for one file copy.

    Valid: the header parses, names a dtype other than objects, has shape (N, width),
    the file is non-empty and holds at least 128 + N * width * item size
    bytes. Memory order and dtype are otherwise not checked.
    """
    f = header_fields(header)
    dims = f["dims"]
    two_d = (F.size(dims) == 2) & dims[0].rlike(r"^[0-9]+$") & (dims[1] == str(width))
    n = F.when(two_d, dims[0].try_cast("long"))
    item = F.regexp_extract(f["descr"], r"^[^0-9\[]*([0-9]+)", 1).try_cast("long")
    # Null where the row count is too large for any file.
    need = F.try_add(F.lit(HEADER_BYTES), F.try_multiply(F.try_multiply(n, F.lit(width)), F.coalesce(item, F.lit(1))))
    reason = (F.when(size_bytes.isNull() | (size_bytes <= 0), F.lit("empty file"))
               .when(header.isNull(), F.lit("no readable header"))
               .when(~f["parses"], F.lit("unparsable header"))
               .when(~f["descr"].rlike(_DTYPE), F.lit("unsupported dtype"))
               .when(~F.coalesce(two_d, F.lit(False)), F.lit("shape is not (N, %d)" % width))
               .when(F.coalesce(size_bytes < need, F.lit(True)), F.lit("truncated file")))
    valid = reason.isNull()
    return F.struct(valid.alias("valid"), F.when(valid, n).alias("rows"), reason.alias("reason"))


# ---------------------------------------------------------------- real files

def header_of(fh) -> tuple[np.dtype, bool, tuple, int]:
    """(dtype, fortran_order, shape, data offset) from the start of a ``.npy`` file.

    Object dtypes are refused: loading them would unpickle arbitrary data.
    """
    version = np.lib.format.read_magic(fh)
    read = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
    shape, fortran, dtype = read(fh)
    if dtype.hasobject:
        raise ValueError("unsupported dtype")
    return dtype, fortran, shape, fh.tell()


def read_header(path: str) -> tuple[np.dtype, bool, tuple, int]:
    with open(path, "rb") as fh:
        return header_of(fh)


def verdict(size: int, head: bytes, width: int = IMAGE_WIDTH) -> tuple[bool, int | None, str | None]:
    """(valid, rows, reason) from a file's size and first bytes; any error means invalid."""
    if size == 0:
        return False, None, "empty file"
    try:
        dtype, _, shape, offset = header_of(io.BytesIO(head))
    except Exception as exc:
        return False, None, f"unreadable: {type(exc).__name__}"
    if len(shape) != 2 or shape[1] != width:
        return False, None, "shape is not (N, %d)" % width
    if size < offset + shape[0] * width * dtype.itemsize:
        return False, None, "truncated file"
    return True, int(shape[0]), None


def file_verdict(path: str, width: int = IMAGE_WIDTH) -> tuple[bool, int | None, str | None]:
    """:func:`verdict` of a file in a mounted folder."""
    try:
        with open(path, "rb") as fh:
            return verdict(os.fstat(fh.fileno()).st_size, fh.read(HEAD_BYTES), width)
    except FileNotFoundError:
        return False, None, "missing file"
    except OSError as exc:
        return False, None, f"unreadable: {type(exc).__name__}"


def row_count(content: bytes) -> int:
    return header_of(io.BytesIO(content[:HEAD_BYTES]))[2][0]


def image_rows(content: bytes, chosen: np.ndarray) -> np.ndarray:
    """The images at the ``chosen`` rows of a whole file's content, as int16 values."""
    dtype, fortran, shape, offset = header_of(io.BytesIO(content[:HEAD_BYTES]))
    images = np.frombuffer(content, dtype, shape[0] * shape[1], offset).reshape(shape, order="F" if fortran else "C")
    return as_pixels(images[chosen])


def as_pixels(block: np.ndarray) -> np.ndarray:
    return (np.rint(block) if block.dtype.kind == "f" else block).astype(np.int16)


def read_rows(path: str, start: int, stop: int) -> np.ndarray:
    """Rows ``start:stop`` of a 2-D ``.npy`` file as uint8-range int16 values.

    Honours the header's dtype and memory order; only the rows asked for are
    read from disk.
    """
    dtype, fortran, shape, offset = read_header(path)
    mm = np.memmap(path, dtype=dtype, mode="r", offset=offset, shape=shape,
                   order="F" if fortran else "C")
    return as_pixels(np.asarray(mm[start:stop]))


def create_file(path: str, rows: int, dtype: str, column_major: bool, width: int = IMAGE_WIDTH) -> None:
    """A file of ``rows`` empty images, to be filled by :func:`write_rows`."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    np.lib.format.open_memmap(path, "w+", np.dtype(dtype), (rows, width), column_major).flush()


def write_rows(path: str, start: int, block: np.ndarray) -> None:
    """Put images at row ``start`` of a file; other rows' bytes are not touched, so tasks can share a file."""
    dtype, fortran, shape, offset = read_header(path)
    block = block.astype(dtype)
    with open(path, "r+b") as fh:
        if not fortran:
            fh.seek(offset + start * shape[1] * dtype.itemsize)
            fh.write(block.tobytes())
            return
        for column in range(shape[1]):
            fh.seek(offset + (column * shape[0] + start) * dtype.itemsize)
            fh.write(block[:, column].tobytes())
