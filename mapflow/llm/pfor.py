"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, vectorized across blocks.

A block stores its values as offsets from its minimum, at a bit width that fits most of them. The rest are
exceptions, whose high bits are stored separately and patched in when decoding (Zukowski et al., "Super-scalar
RAM-CPU cache compression", 2006). A block of ``BLOCK_SIZE`` values is laid out as:

* a header: the minimum (4 bytes, little-endian), the bit width, the number of exceptions, and the size in
  bytes of an exception's high bits (1 byte each);
* one bit plane of ``BLOCK_SIZE`` bits for each bit of the width, least significant first;
* for each exception, its index in the block (1 byte) and its high bits (little-endian).
"""

from __future__ import annotations

import math

import numpy as np

BLOCK_SIZE = 128
PERCENTILE = 90

HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)

_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])
_PLANE_BYTES = BLOCK_SIZE // 8


def encode_blocks(
    blocks: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a matrix with one block per row. Return the encoded bytes and each block's starting byte offset."""
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    residuals = blocks - headers["minimum"][:, None]
    sorted_residuals = np.sort(residuals, axis=1)
    headers["width"] = _bit_lengths(
        sorted_residuals[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
    )
    headers["high_bytes"] = (
        _bit_lengths(sorted_residuals[:, -1]) - headers["width"] + 7
    ) // 8

    high_bits = residuals >> headers["width"].astype(np.uint32)[:, None]
    exception_indices = np.flatnonzero(high_bits != 0)
    headers["exceptions"] = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )
    exceptions = np.zeros(len(exception_indices), _EXCEPTION_DTYPE)
    exceptions["place"], exceptions["high"] = (
        exception_indices % BLOCK_SIZE,
        high_bits.take(exception_indices),
    )

    planes = np.zeros((len(blocks), headers["width"].max(), _PLANE_BYTES), np.uint8)
    for shift in range(0, planes.shape[1], 8):
        octets = (residuals >> shift).astype(np.uint8)
        for bit in range(shift, min(shift + 8, planes.shape[1])):
            planes[:, bit] = np.packbits(octets & (1 << bit % 8)).reshape(
                -1, _PLANE_BYTES
            )

    sections, sizes = _compute_byte_layout(headers)
    encoded = np.empty(len(sections), np.uint8)
    encoded[sections == 0] = headers.view(np.uint8)
    encoded[sections == 1] = planes[_plane_mask(headers)].ravel()
    encoded[sections == 2] = exceptions.view(np.uint8)[_exception_byte_mask(headers)]
    return encoded, np.cumsum(sizes) - sizes


def decode_blocks(encoded: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the output of :func:`encode_blocks` into a matrix with one block per row."""
    headers = (
        encoded[block_offsets[:, None] + np.arange(HEADER_DTYPE.itemsize)]
        .view(HEADER_DTYPE)
        .ravel()
    )
    sections, _ = _compute_byte_layout(headers)
    planes = np.zeros((len(headers), headers["width"].max(), _PLANE_BYTES), np.uint8)
    planes[_plane_mask(headers)] = encoded[sections == 1].reshape(-1, _PLANE_BYTES)
    exceptions = np.zeros(headers["exceptions"].sum(), _EXCEPTION_DTYPE)
    exceptions.view(np.uint8)[_exception_byte_mask(headers)] = encoded[sections == 2]

    residuals = np.zeros(len(headers) * BLOCK_SIZE, np.uint32)
    for shift in range(0, planes.shape[1], 8):
        octets = np.zeros(len(residuals), np.uint8)
        for bit in range(shift, min(shift + 8, planes.shape[1])):
            octets |= np.unpackbits(planes[:, bit]) * np.uint8(1 << bit % 8)
        residuals |= octets.astype(np.uint32) << shift
    block_indices = np.repeat(np.arange(len(headers)), headers["exceptions"])
    residuals[block_indices * BLOCK_SIZE + exceptions["place"]] |= (
        exceptions["high"] << headers["width"][block_indices]
    )
    return residuals.reshape(-1, BLOCK_SIZE) + headers["minimum"][:, None]


def _compute_byte_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's section (0 = header, 1 = bit plane, 2 = exception) and each block's size in bytes."""
    width, exceptions, high_bytes = (
        headers[name].astype(int) for name in ("width", "exceptions", "high_bytes")
    )
    sizes = np.column_stack(
        [
            np.full_like(width, HEADER_DTYPE.itemsize),
            width * _PLANE_BYTES,
            exceptions * (1 + high_bytes),
        ]
    )
    return np.repeat(
        np.tile(np.arange(3, dtype=np.uint8), len(headers)), sizes.ravel()
    ), sizes.sum(axis=1)


def _plane_mask(headers: np.ndarray) -> np.ndarray:
    return np.arange(headers["width"].max()) < headers["width"][:, None]


def _exception_byte_mask(headers: np.ndarray) -> np.ndarray:
    high_bytes = np.repeat(headers["high_bytes"], headers["exceptions"])
    return (np.arange(_EXCEPTION_DTYPE.itemsize) <= high_bytes[:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]
