"""Split texts into the pieces that a byte-level BPE encodes one by one, many texts at a time.

The pieces are those of the usual pattern of such vocabularies:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

They follow from where the class of the characters changes, so they are found with array
operations over all characters of a batch instead of a regular expression.
"""

from __future__ import annotations

import functools

import numpy as np
import regex

OTHER, LETTER, NUMBER, SPACE = range(4)

# Unicode's White_Space characters: ranges of code points, both ends included.
WHITE_SPACE = [(0x9, 0xD), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
               (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)]
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]  # pieces of their own after an apostrophe


@functools.cache
def character_classes() -> np.ndarray:
    """Class of every Unicode code point."""
    classes = np.zeros(0x110000, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]  # without surrogates, which no text holds
    every, points = "".join(map(chr, points)), np.array(points)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            classes[points[found.start() : found.end()]] = kind
    for first, last in WHITE_SPACE:
        classes[first : last + 1] = SPACE
    return classes


def piece_starts(data: np.ndarray, offsets: np.ndarray, special: bytes = b"") -> np.ndarray:
    """Byte position of the start of every piece of the rows in `data`, cut at `offsets`.

    Occurrences of `special`, if given, are pieces of their own, as are the texts around them.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    raw = data.tobytes()
    points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
    lead = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
    kinds = character_classes()[points]

    hard = offsets[:-1][np.diff(offsets) > 0]
    marks = []
    if special:
        ends = set(offsets.tolist())
        at = raw.find(special)
        while at >= 0:
            stop = at + len(special)
            if not any(at < edge < stop for edge in ends.intersection(range(at + 1, stop))):
                marks.append((at, stop))
                at = raw.find(special, stop)
            else:
                at = raw.find(special, at + 1)
        hard = np.unique(np.concatenate([hard, np.array(marks, np.int64).ravel()]))
        hard = hard[hard < len(data)]
    fresh = np.zeros(len(points) + 1, bool)  # characters that begin a text
    fresh[np.searchsorted(lead, hard)] = True
    fresh[-1] = True

    start = fresh[:-1].copy()
    change = np.flatnonzero((kinds[1:] != kinds[:-1]) & ~fresh[1:-1]) + 1
    start[change] = True
    after_space = change[kinds[change - 1] == SPACE]
    start[after_space - 1] = True
    start[after_space[points[after_space - 1] == 32]] = False

    quotes = np.flatnonzero((points[:-1] == 39) & start[:-1] & (kinds[1:] == LETTER) & ~fresh[1:-1])
    for at in quotes.tolist():
        for ending in ENDINGS:
            stop = at + 1 + len(ending)
            if stop <= len(points) and not fresh[at + 1 : stop].any() and np.array_equal(points[at + 1 : stop], [*map(ord, ending)]):
                start[at + 1] = False
                if stop < len(points):
                    start[stop] |= kinds[stop] == LETTER
                break
    starts = lead[start]
    for first, stop in marks:
        starts = starts[(starts <= first) | (starts >= stop)]
    return starts
