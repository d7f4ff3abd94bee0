"""SuperMinHash signatures of many sets at once."""

from __future__ import annotations

import numpy as np

from orderlens.llm.hashing import mix

EMPTY = np.uint64(2**64 - 1)


def signatures(owner: np.ndarray, elements: np.ndarray, sets: int, width: int) -> np.ndarray:
    """One row of ``width`` minima for each set; two rows agree in a place as often as the sets overlap.

    Every element walks through its own random permutation of the places.  Its
    value at step ``j`` is ``j`` plus a random fraction, so a set whose places
    are all taken after a step can't improve and stops there.  ``owner`` holds
    each element's set number.  Sets without elements keep ``EMPTY``.
    """
    best = np.full(sets * width, EMPTY)
    walk: np.ndarray | None = None
    for step in range(width):
        random = mix(elements, 2 * step + 1)
        swap = step + ((random >> np.uint64(32)) * np.uint64(width - step) >> np.uint64(32)).astype(np.int64)
        if walk is None:
            place = swap
        else:
            row = np.arange(len(elements))
            place = walk[row, swap].astype(np.int64)
            walk[row, swap] = walk[:, step]
        value = (np.uint64(step) << np.uint64(56)) | (mix(elements, 2 * step + 2) >> np.uint64(8))
        np.minimum.at(best, owner * width + place, value)
        open_sets = (best.reshape(sets, width) == EMPTY).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        owner, elements = owner[going], elements[going]
        if walk is None:
            walk = np.tile(np.arange(width, dtype=np.uint8), (len(elements), 1))
            walk[np.arange(len(elements)), swap[going]] = 0
        else:
            walk = walk[going]
    return best.reshape(sets, width)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """Hash each run of places of a signature into one key for each band."""
    sets, width = signature.shape
    rows = width // bands
    keys = np.zeros((sets, bands), np.uint64)
    for k in range(rows):
        keys = mix(keys ^ signature[:, k:rows * bands:rows], k + 1)
    return mix(keys + np.arange(bands, dtype=np.uint64), rows + 1)
