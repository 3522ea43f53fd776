"""XOR checksums and byte extraction for binary columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _xor_values(values: pa.Array) -> pa.Array:
    values = values.fill_null(b"").cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    is_nonempty = offsets[1:] > offsets[:-1]
    checksums = np.zeros(len(values), np.int32)
    if is_nonempty.any():
        data = np.frombuffer(data_buffer, np.int8, offsets[-1])
        checksums[is_nonempty] = np.bitwise_xor.reduceat(
            data, offsets[:-1][is_nonempty]
        )
    return pa.array(checksums)


def xor_bytes(content: Column) -> Column:
    """Return the XOR of a value's bytes as a signed 8-bit integer, or 0 if it is empty or null.

    Aggregating signed checksums with `bit_xor` gives the signed checksum of all their bytes. Spark
    has no built-in expression to reduce over a value's bytes, so this uses a UDF on Arrow buffers.
    """
    return F.arrow_udf(_xor_values, "int")(content)


def signed_byte(content: Column, position: Column) -> Column:
    """Return the byte at a 0-based position as a signed 8-bit integer, or 0 past the end."""
    hex_digits = F.hex(F.substring(content, position + 1, 1))
    unsigned = F.coalesce(F.conv(hex_digits, 16, 10).cast("int"), F.lit(0))
    return unsigned.bitwiseXOR(128) - 128


def pair_xor(content: Column, pair_index: Column) -> Column:
    """Return the signed XOR of a byte pair: bytes 0 and 1 for pair 0, 2 and 3 for pair 1, etc."""
    return signed_byte(content, 2 * pair_index).bitwiseXOR(
        signed_byte(content, 2 * pair_index + 1)
    )
