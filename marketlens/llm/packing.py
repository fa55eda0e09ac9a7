"""Pack a document's token ids into one binary value, which Spark transfers far faster than an array.

The first byte is the id width in bytes (2 or 4), followed by the ids as little-endian integers.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, length, substring

# Exclusive upper bound on token ids, which limits the size of any table indexed by id.
ID_LIMIT = 2**20

PACKED_EMPTY_IDS = bytes([2])


def pack(documents: pa.ListArray) -> pa.Array:
    """Encode each list of ids as binary. Raise `ValueError` for null, negative or oversized ids."""
    ids = documents.flatten().fill_null(-1).to_numpy()
    if ids.min(initial=0) < 0 or ids.max(initial=0) >= ID_LIMIT:
        raise ValueError(f"token ids must lie between 0 and {ID_LIMIT - 1}")
    downcast = ids.astype("<u2" if ids.max(initial=0) < 2**16 else "<u4")
    offsets = documents.offsets.to_numpy()
    header = bytes([downcast.itemsize])
    spans = pairwise(offsets - offsets[0])
    return pa.array(
        [header + downcast[start:end].tobytes() for start, end in spans], pa.binary()
    )


def unpack(documents: pa.Array) -> np.ndarray:
    """Decode one or more packed documents into a flat array of token ids."""
    id_arrays = [
        np.frombuffer(data, f"<u{data[0]}", offset=1) for data in documents.to_pylist()
    ]
    return np.concatenate(id_arrays, dtype=np.int64)


def packed_size(col_name: str) -> Column:
    """Return the number of token ids in each value of a packed column."""
    width = F.ascii(substring(col_name, 1, 1).cast("string"))
    return floor((length(col_name) - 1) / width)
