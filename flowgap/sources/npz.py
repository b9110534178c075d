"""NumPy packet archives (``.npz`` with a structured array member ``packets``).

Archives are read as whole files by ``binaryFile`` (one task per file). The
array is unpacked as a stream, a bounded number of elements at a time, so a task
holds the packed file once, as it came from Spark, but never the whole array. The capture id is the
archive's file stem.
"""

from __future__ import annotations

import sys
import zipfile
from pathlib import PurePosixPath

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from flowgap.sources.tables import PACKETS_SCHEMA

# Python workers need not have this package installed: ship its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


FIELDS = {"timestamp_us": "timestamp", "stream": "stream", "sent": "sent", "seqnum": "seqnum", "ack": "ack", "acknum": "acknum"}
# Array elements unpacked at a time.
ELEMENTS_PER_FRAME = 1 << 16
ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string()}
PACKETS_ARROW = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, PACKETS_SCHEMA.split(","))])


def _elements(content: pa.Buffer):
    """The ``packets`` array of one archive in runs of bounded length, each with the number of its first element."""
    with zipfile.ZipFile(pa.BufferReader(content)) as archive, archive.open("packets.npy") as member:
        version = np.lib.format.read_magic(member)
        read_header = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
        (length,), _, dtype = read_header(member)
        for first in range(0, length, ELEMENTS_PER_FRAME):
            count = min(ELEMENTS_PER_FRAME, length - first)
            yield first, np.frombuffer(member.read(count * dtype.itemsize), dtype, count)


def _addresses(column: np.ndarray) -> list[str | None]:
    texts = (x.decode("ascii", "replace") if isinstance(x, bytes) else str(x) for x in column.tolist())
    return [x.rstrip("\x00") or None for x in texts]


def _decode_archives(batches):
    """Packet rows of batches of (path, content) rows."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            capture_id = int(PurePosixPath(path.as_py()).stem)
            for first, packets in _elements(content.as_buffer()):
                rows = {"capture_id": capture_id, "frame_no": np.arange(first, first + len(packets))}
                rows |= {name: packets[field] for name, field in FIELDS.items()}
                for end in ("src", "dst"):
                    rows[end] = _addresses(packets[end])
                    ports = pd.array(packets[f"{end}_port"].astype(np.int64), dtype="Int32")
                    ports[[x is None for x in rows[end]]] = pd.NA
                    rows[f"{end}_port"] = ports
                yield pa.RecordBatch.from_pandas(pd.DataFrame(rows), PACKETS_ARROW, preserve_index=False)
        # The next archives are read once these are let go.
        del batch, path, content


def read_npz(spark: SparkSession, folder: str) -> DataFrame:
    """Packet rows of every ``.npz`` archive under ``folder`` (searched recursively)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.npz")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInArrow(_decode_archives, PACKETS_SCHEMA)
