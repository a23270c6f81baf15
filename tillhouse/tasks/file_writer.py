"""Write rows to files with custom names, which Spark's writers do not support."""

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem


def escape_file_name(name: str) -> str:
    """Percent-encode characters that would allow path traversal or hide the file from Spark."""
    escaped = quote(name, safe=" ()[]+,&'")
    return re.sub(r"^[._]|_$", lambda match: f"%{ord(match[0]):X}", escaped)


def write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write consecutive ``(file_name, body)`` rows with the same name to one file; yield the file count.

    Each file is written to a hidden temporary path and then moved into place, so a failed or
    retried task never exposes a partial file to readers.
    """
    uri = quote(re.sub(r"^s3a:", "s3:", folder_uri), safe=":/@")
    file_system, folder = FileSystem.from_uri(uri)
    rows = (row for batch in batches for row in zip(*map(np.asarray, batch.columns)))
    file_count = 0
    for name, file_rows in groupby(rows, itemgetter(0)):
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**16
        ) as stream:
            for _, body in file_rows:
                stream.write(body)
        file_system.move(temp_path, f"{folder}/{escape_file_name(name)}")
        file_count += 1
    yield pa.record_batch({"files": [file_count]})
