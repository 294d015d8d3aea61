"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

Deltas between sorted hashes are roughly geometrically distributed, the optimal case for this code: `n` of `u` possible
values take about `log2(u / n) + 1.5` bits each. A message contains a header, all delta remainders in binary, and
then all quotients in unary. Storing the two separately allows both encoding and decoding to be vectorised.
"""

import struct

import numpy as np

# Value count and remainder bit width.
HEADER = struct.Struct("<IB")


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative 64-bit integers sorted in ascending order. Duplicates are allowed."""
    if len(values) == 0:
        return HEADER.pack(0, 0)
    deltas = np.diff(np.asarray(values, np.int64), prepend=0)
    bit_width = max(int(values[-1]) // len(values), 1).bit_length() - 1
    remainders = np.unpackbits(
        deltas.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1
    )[:, 64 - bit_width :]
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return (
        HEADER.pack(len(values), bit_width)
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(message: bytes) -> np.ndarray:
    """Decode a message produced by `encode` back into the original values."""
    count, bit_width = HEADER.unpack_from(message)
    bits = np.unpackbits(np.frombuffer(message, np.uint8)[HEADER.size :])
    padded = np.zeros((count, 64), np.uint8)
    padded[:, 64 - bit_width :] = bits[: count * bit_width].reshape(count, bit_width)
    remainders = np.packbits(padded).view(">i8")
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum((quotients << bit_width) | remainders)
