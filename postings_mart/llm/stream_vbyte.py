"""Stream VByte codec for unsigned 32-bit integers (Lemire, Kurz and Rupp, 2018).

Each integer takes one to four little-endian data bytes. Its length minus one is stored in two bits of a control
byte, four integers per byte starting from the low bits. Control bytes are stored separately from the data, so one
lookup in a 256-row table locates the data bytes of four integers without per-integer branching.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# For each control byte, a mask of which of the 16 bytes of its four integers are stored.
_STORED_BYTE_MASK = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_byte_count(count: int) -> int:
    return (count + 3) // 4


def encode(values: np.ndarray) -> bytes:
    """Encode the values as control bytes followed by data bytes. The last group of four is zero-padded."""
    groups = np.zeros((control_byte_count(len(values)), 4), "<u4")
    groups.reshape(-1)[: len(values)] = values
    length_codes = (
        (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return (
        control.tobytes()
        + groups.view(np.uint8)
        .compress(_STORED_BYTE_MASK.take(control, axis=0).reshape(-1))
        .tobytes()
    )


def decode(encoded: bytes | memoryview, count: int) -> np.ndarray:
    control, data = np.split(
        np.frombuffer(encoded, np.uint8), [control_byte_count(count)]
    )
    expanded = np.zeros(16 * len(control), np.uint8)
    expanded[np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0))] = data
    return expanded.view("<u4")[:count]
