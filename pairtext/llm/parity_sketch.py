"""Parity sketches of sets: exact search for sets with a high Jaccard similarity.

Every element of a set flips one bit of a bit sketch, so the Hamming distance of two sketches
is at most the size of the sets' symmetric difference. Sets of similar size with Jaccard
similarity t or more differ in at most D elements. With a very wide sketch cut into K > D
parts, at least K - D parts of such sets are equal. A part is stored as the XOR of the 64-bit
codes of its flipped bits, and sets that share a part are candidates.

Parts that hold no element or only one say little, and many unrelated sets share them. A set
leaves them out where it has more than D parts with two or more elements, because an equal
part with two or more elements is then certain for each of its similar sets. A set with more
than K - D empty parts is cut again with another hash, up to CUTS times; the last cut keeps
even its empty parts. So no similar pair is lost.
"""

from __future__ import annotations

import numpy as np

from pairtext.llm.text_arrays import mix

Threshold = tuple[int, int]  # similarity as a fraction: (9, 10) is 0.9

BAND_GROWTH = 1.5  # sizes in a band differ by about this factor
SPARE_PARTS = 0.25  # K exceeds D by this share
CUTS = 8
SKETCH_BITS = (256, 8192)  # fewest and most bits of the sketches that are compared as a whole


def band_edges(threshold: Threshold, largest: int) -> np.ndarray:
    """Smallest set size of each band, up to the one above `largest`.

    Bands are wide enough that similar sets lie in the same band or in neighbouring ones.
    """
    part, whole = threshold
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH), -(-edges[-1] * whole // part)))
    return np.array([*edges, edges[-1] * 2], np.int64)


def most_different(threshold: Threshold, size_sum):
    """Largest symmetric difference of two similar sets whose sizes add up to `size_sum`."""
    part, whole = threshold
    return size_sum * (whole - part) // (whole + part)


def part_keys(hashes: np.ndarray, begins: np.ndarray, threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch parts of many sets, and the index of the set each key belongs to.

    `hashes` holds the 52-bit element hashes of set i, ascending, from begins[i] to
    begins[i + 1]. Two sets with at least the similarity `threshold` share a key.
    """
    sizes = np.diff(begins)
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    if not len(sizes) or not sizes.max():
        return keys[0], owners[0]
    part, whole = threshold
    edges = band_edges(threshold, int(sizes.max()))
    own = np.searchsorted(edges, sizes, side="right") - 1
    reaches_next = sizes * whole >= edges[own + 1] * part
    for band in np.unique(np.concatenate([own[sizes > 0], own[reaches_next & (sizes > 0)] + 1])):
        sets = np.flatnonzero((sizes > 0) & ((own == band) | ((own == band - 1) & reaches_next)))
        largest = edges[band + 1] - 1
        most = int(most_different(threshold, 2 * largest))
        parts = most + 1 + int(most * SPARE_PARTS + 0.8)
        for cut in range(CUTS):
            counts = sizes[sets]
            firsts = np.cumsum(counts) - counts
            elements = hashes[np.repeat(begins[sets] - firsts, counts) + np.arange(counts.sum())]
            if cut:
                elements = mix(elements + np.uint64(cut)) >> np.uint64(12)
            # The upper 32 of 52 bits choose the part, so ascending hashes give ascending parts.
            cell = ((elements >> np.uint64(20)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            cell += np.repeat(np.arange(len(sets)) * parts, counts)
            code = mix(elements)
            if cut:
                order = np.argsort(cell, kind="stable")
                cell, code = cell[order], code[order]
            start = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
            held = np.diff(np.append(start, len(code)))
            digest, cell = np.bitwise_xor.reduceat(code, start), cell[start]
            differ = most_different(threshold, counts + np.minimum(counts * whole // part, largest))
            strong = np.bincount(cell // parts, weights=held > 1, minlength=len(sets)) > differ
            sparse = np.bincount(cell // parts, minlength=len(sets)) <= differ
            if cut == CUTS - 1 and sparse.any():
                every = (np.flatnonzero(sparse)[:, None] * parts + np.arange(parts)).ravel()
                empty = np.setdiff1d(every, cell)
                cell, held = np.append(cell, empty), np.append(held, np.zeros(len(empty), held.dtype))
                digest = np.append(digest, np.zeros(len(empty), np.uint64))
            keep = (held > 1) | ~strong[cell // parts]
            digest, cell = digest[keep], cell[keep]
            place = (np.uint64(band) << np.uint64(40)) + (np.uint64(cut) << np.uint64(36))
            keys.append(mix(digest ^ mix(place + (cell % parts).astype(np.uint64))))
            owners.append(sets[cell // parts])
            sets = sets[sparse]
            if not len(sets):
                break
    return np.concatenate(keys), np.concatenate(owners)


def _sketches(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of 64-bit words per set; each element flips one of `bits` bits."""
    rows = np.zeros((len(sets), bits), np.uint8)
    for row, elements in zip(rows, sets, strict=True):
        row[:] = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(rows, axis=1).view(np.uint64)


def similar_groups(sets: list[np.ndarray], threshold: Threshold) -> np.ndarray:
    """Label sets so that two have the same label if similar sets connect them.

    Each set is a sorted array of distinct 52-bit hashes. A set's sketch is compared with
    those of all smaller sets of similar size; only sets that may be similar by that and are
    not connected yet are compared in full.
    """
    part, whole = threshold
    sizes = np.array([len(s) for s in sets], np.int64)
    labels = np.arange(len(sets))
    order = np.argsort(sizes, kind="stable")
    ordered = sizes[order]
    bits = min(max(SKETCH_BITS[0], 1 << int(4 * ordered[-1]).bit_length()), SKETCH_BITS[1]) if len(sets) else 0
    step = max(1, (1 << 25) // max(bits, 1))
    sketch = [_sketches([sets[i] for i in order[at : at + step]], bits) for at in range(0, len(order), step)]
    sketch = np.concatenate(sketch) if sketch else np.zeros((0, 0), np.uint64)
    for at in range(1, len(order)):
        first = int(np.searchsorted(ordered, -(-ordered[at] * part // whole)))
        if first >= at or not ordered[at]:
            continue
        here = order[at]
        near = np.bitwise_count(sketch[first:at] ^ sketch[at]).sum(axis=1, dtype=np.int64)
        near = order[first:at][near <= most_different(threshold, ordered[first:at] + ordered[at])]
        near = near[labels[near] != labels[here]]
        while len(near):
            other, near = near[0], near[1:]
            common = len(np.intersect1d(sets[here], sets[other], assume_unique=True))
            if common * whole >= part * (sizes[here] + sizes[other] - common):
                labels[labels == labels[other]] = labels[here]
                near = near[labels[near] != labels[here]]
    return labels
