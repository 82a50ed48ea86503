"""Vectorized CRC-32 over arrays of byte strings.

Strings of equal length are stacked as matrix rows, and all their CRC registers are updated one column at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from redeemark.llm.batches import byte_buffer, changes

# CRC-32 polynomial in reflected (bit-reversed) form.
POLYNOMIAL = 0xEDB88320

# Wider matrices are reshaped to this width, so a very long string doesn't need one loop iteration per byte.
_COLUMNS = 64


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * np.uint32(POLYNOMIAL)
    return table


_CRC_TABLE = _build_crc_table()


def crc32(values: pa.Array) -> np.ndarray:
    """Return the unsigned CRC-32 of each value in a binary array. The array must not contain nulls."""
    data, offsets = byte_buffer(values)
    lengths = np.diff(offsets)
    checksums = np.empty(len(values), np.uint32)
    length_order = np.argsort(lengths)
    for rows in np.split(length_order, np.flatnonzero(changes(lengths[length_order])))[
        1:
    ]:
        checksums[rows] = ~_compute_registers(
            sliding_window_view(data, lengths[rows[0]])[offsets[rows]]
        )
    return checksums


def _update_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    for column in matrix.T:
        registers = (
            _CRC_TABLE.take(registers.astype(np.uint8) ^ column) ^ registers >> 8
        )
    return registers


# Lookup tables that advance a register by ``_COLUMNS`` zero bytes, one for each of the register's four bytes.
_ZERO_SHIFT_TABLES = _update_registers(
    np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]]),
    np.zeros(_COLUMNS, np.uint8),
)


def _compute_registers(matrix: np.ndarray) -> np.ndarray:
    """Return the final CRC register for each row.

    CRC is linear, so the blocks of a long row are processed in parallel and then combined pairwise, advancing the left
    block's register by one zero byte for each byte in the right block.
    """
    head, tail = np.hsplit(matrix, [matrix.shape[1] % _COLUMNS])
    registers = _update_registers(np.full(len(matrix), 0xFFFFFFFF, np.uint32), head)
    if not tail.size:
        return registers
    blocks = tail.reshape(-1, _COLUMNS)
    partial_crcs = np.column_stack(
        [
            registers,
            _update_registers(np.zeros(len(blocks), np.uint32), blocks).reshape(
                len(matrix), -1
            ),
        ]
    )
    shift_tables = _ZERO_SHIFT_TABLES
    while partial_crcs.shape[1] > 1:
        partial_crcs = np.pad(partial_crcs, ((0, 0), (partial_crcs.shape[1] % 2, 0)))
        partial_crcs = (
            _shift_registers(shift_tables, partial_crcs[:, ::2]) ^ partial_crcs[:, 1::2]
        )
        shift_tables = _shift_registers(shift_tables, shift_tables)
    return partial_crcs[:, 0]


def _shift_registers(shift_tables: np.ndarray, registers: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [
            table[registers >> 8 * byte_index & 255]
            for byte_index, table in enumerate(shift_tables)
        ]
    )
