"""Difference-cover (DC3) suffix array construction (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys``, packing indices into the low bits if they fit, as ``np.sort`` is faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes of ``symbols`` (positive 64-bit integers)."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.pad(symbols, (0, 3))
    base = int(symbols.max()) + 1
    pairs = text[:-1] * base + text[1:]
    if base**2 * max(base, size + 1) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Rank the triples at positions 1 and 2 modulo 3. The mod-1 group ends in a padded triple, which
    # acts as a sentinel so that suffix comparisons never cross into the mod-2 group.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * base + text[sample + 2]
    order = _argsort(triples)
    triple_ranks = np.empty_like(order)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if triple_ranks[order[-1]] < len(sample):
        # A unique rank ends any comparison, so the recursion only needs one after a tied rank.
        recurse_mask = np.bincount(triple_ranks)[triple_ranks] > 1
        recurse_mask[1:] |= recurse_mask[:-1]
        recurse_indices = np.flatnonzero(recurse_mask)
        order[recurse_mask[order]] = recurse_indices[
            suffix_array(triple_ranks[recurse_indices])
        ]
    sample = sample[order]
    sample = sample[sample < size]
    ranks = np.zeros(size + 2, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # Merge in the mod-0 suffixes. After one or two symbols, both suffixes in a comparison are at
    # sample positions, whose ranks break the tie.
    mod1_keys = text[:size] * (size + 1) + ranks[1:-1]
    mod2_keys = pairs[:size] * (size + 1) + ranks[2:]
    mod0_starts = 3 * _argsort(mod1_keys[::3])
    is_mod1 = sample % 3 == 1
    insert_positions = np.searchsorted(
        mod1_keys[sample[is_mod1]], mod1_keys[mod0_starts]
    )
    insert_positions += np.searchsorted(
        mod2_keys[sample[~is_mod1]], mod2_keys[mod0_starts]
    )
    return np.insert(sample, insert_positions, mod0_starts)


def equal_prefixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return whether the ``length`` bytes at each start offset match those at the next one."""
    step = max(width for width in (1, 2, 4, 8) if width <= length)
    words = np.ndarray(len(data) - step + 1, f"u{step}", data, strides=(1,))
    candidates = np.arange(len(starts) - 1)
    left = starts[:-1]
    right = starts[1:]
    # Adjacent sorted suffixes tend to share a prefix, so checking the last bytes first prunes most.
    for offset in [length - step, *range(0, length - step, step)]:
        matches = words[left + offset] == words[right + offset]
        if not matches.all():
            candidates = candidates[matches]
            left = left[matches]
            right = right[matches]
    is_equal = np.zeros(len(starts) - 1, bool)
    is_equal[candidates] = True
    return is_equal
