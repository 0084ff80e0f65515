"""Simple-8b: as many small integers in each 64-bit word as fit.

The top 4 bits of a word, its selector, say how many values of how many bits the
other 60 hold.  Selector 0 is the escape for values of more than 60 bits: the word
holds a position in a separate list of whole values.  Values are coded in blocks of
``BLOCK``; the offset of each block's first word lets blocks be read on their own and
many at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
# How many values a word holds for selectors 1 to 14, and how many bits each has.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = tuple(60 // count for count in COUNTS)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, block offsets, escaped values)`` of unsigned values."""
    values = np.ascontiguousarray(values, np.uint64)
    blocks = -(-len(values) // BLOCK)
    table = np.zeros((blocks, BLOCK + max(COUNTS)), np.uint64)          # zeros after a block's end fill its last word
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[:len(values)] = values
    escapes = padded[padded >> np.uint64(60) > 0]
    table[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    selector = _densest(table)
    at, row = np.zeros(blocks, np.int64), np.arange(blocks)
    length = np.full(blocks, BLOCK)
    if blocks:
        length[-1] = len(values) - (blocks - 1) * BLOCK
    taken = np.array((1, *COUNTS))
    rows, places = [], []
    while len(row):                                                     # one word of every unfinished block per step
        rows.append(row)
        places.append(at[row])
        at[row] += taken[selector[row, at[row]]]
        row = row[at[row] < length[row]]
    rows = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    places = np.concatenate(places) if places else np.zeros(0, np.int64)
    order = np.lexsort((places, rows))
    rows, places = rows[order], places[order]
    chosen = selector[rows, places]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS), 1):
        mine = np.flatnonzero(chosen == s)
        for k in range(count if len(mine) else 0):
            words[mine] |= table[rows[mine], places[mine] + k] << np.uint64(k * width)
    words[chosen == 0] = np.arange(len(escapes), dtype=np.uint64)
    return words, np.searchsorted(rows, np.arange(blocks)).astype(np.int64), escapes


def _densest(table: np.ndarray) -> np.ndarray:
    """For each place the selector that packs the most values from there on; 0 where one needs more than 60 bits."""
    bits = np.zeros(table.shape, np.uint8)
    for width in sorted(set(WIDTHS)):                                   # the narrowest usable width of each value
        bits[table >> np.uint64(width) > 0] = width + 1
    best = np.zeros((len(table), BLOCK), np.uint8)
    widest, seen = bits, 1                                              # widest of the next ``seen`` values
    for s in range(len(COUNTS), 0, -1):
        while seen < COUNTS[s - 1]:
            step = min(seen, COUNTS[s - 1] - seen)
            widest = np.maximum(widest[:, :widest.shape[1] - step], widest[:, step:])
            seen += step
        best[widest[:, :BLOCK] <= WIDTHS[s - 1]] = s
    return best


def decode(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` values coded in whole blocks of words."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    count = np.array((1, *COUNTS))[chosen]
    before = np.cumsum(count) - count
    block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    place = before - before[offsets][block] if len(words) else before
    out = np.zeros(len(offsets) * BLOCK + max(COUNTS), np.uint64)
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS), 1):
        mine = np.flatnonzero(chosen == s)
        if not len(mine):
            continue
        mask = np.uint64((1 << width) - 1)
        for k in range(count):
            inside = mine if count == 1 else mine[place[mine] + k < BLOCK]
            out[block[inside] * BLOCK + place[inside] + k] = words[inside] >> np.uint64(k * width) & mask
    escaped = np.flatnonzero(chosen == 0)
    out[block[escaped] * BLOCK + place[escaped]] = escapes[words[escaped].astype(np.int64)]
    return out[:total]
