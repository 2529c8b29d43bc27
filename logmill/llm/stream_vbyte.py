"""Stream VByte codec for lists of uint32 values, with separate control and data streams.

Each value takes 1 to 4 little-endian data bytes. A control byte stores ``length - 1`` for four
values in two bits each, starting from the lowest bits, and every list starts a new control
byte. See Lemire, Kurz and Rupp, "Stream VByte: Faster Byte-Oriented Integer Compression" (2018).
"""

import numpy as np
import pyarrow as pa

from logmill.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    concat_ranges,
)

# Lookup tables by control byte: its four value lengths, and which of their 16 bytes are stored.
_VALUE_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASKS = (np.arange(4) < _VALUE_LENGTHS[:, :, None]).reshape(256, 16)
_GROUP_SIZES = _VALUE_LENGTHS.sum(axis=1)


def pack(values: np.ndarray, list_lengths: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Split ``values`` by ``list_lengths`` and encode each list as control bytes and data bytes."""
    control_offsets, is_value = _control_layout(list_lengths)
    padded = np.zeros(len(is_value), "<u4")
    padded[is_value] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8).compress(_stored_byte_mask(control, is_value))
    data_offsets = lengths_to_offsets(_GROUP_SIZES.take(control))[
        control_offsets
    ] - lengths_to_offsets(-list_lengths % 4)
    return to_binary_array(control, control_offsets), to_binary_array(
        data, data_offsets
    )


def unpack(control: pa.Array, data: pa.Array, list_lengths: np.ndarray) -> np.ndarray:
    """Decode all lists into a single flat array of values."""
    _, is_value = _control_layout(list_lengths)
    padded = np.zeros(len(is_value), "<u4")
    byte_positions = np.flatnonzero(
        _stored_byte_mask(flatten_binary_array(control)[0], is_value)
    )
    padded.view(np.uint8)[byte_positions] = flatten_binary_array(data)[0]
    return padded[is_value]


def _control_layout(list_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's control byte offset and a mask of the non-padding slots."""
    control_offsets = lengths_to_offsets((list_lengths + 3) // 4)
    is_value = np.ones(4 * control_offsets[-1], bool)
    is_value[
        concat_ranges(4 * control_offsets[:-1] + list_lengths, -list_lengths % 4)
    ] = False
    return control_offsets, is_value


def _stored_byte_mask(control: np.ndarray, is_value: np.ndarray) -> np.ndarray:
    mask = _STORED_BYTE_MASKS.take(control, axis=0).reshape(-1, 4)
    mask[np.flatnonzero(~is_value)] = False
    return mask.ravel()
