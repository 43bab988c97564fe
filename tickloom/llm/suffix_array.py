"""Linear-time, non-recursive suffix array construction by grouping (GSACA; Baier, 2016).

The Lyndon prefix of a suffix extends up to the next smaller suffix. The first phase groups and sorts the suffixes
by that prefix, and the second induces the order within each group from the suffixes that follow the prefixes.
"""

from __future__ import annotations

import numpy as np


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``data``, in lexicographic order."""
    return np.array(_induce_suffix_order(*_build_lyndon_groups(data)), np.int64)


def _build_lyndon_groups(data: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group, identified by its start index in the suffix array, and its previous smaller suffix.

    Suffixes are initially grouped by first byte, and groups are processed in descending order. A group's prefix
    extends those of its members' previous smaller suffixes, which move to a new group at the end of their old one.
    """
    counts = np.bincount(data, minlength=256)
    bucket_starts = np.cumsum(counts) - counts
    buckets = np.split(np.argsort(data, kind="stable"), bucket_starts[1:])
    # Position -1 is a sentinel before the text, in a group below all others.
    group_ids = [*bucket_starts[data].tolist(), -1]
    previous_smaller = [-1] * len(data)
    group_sizes = [0] * len(data)
    group_members: list[list[int] | None] = [None] * len(data)
    for byte in np.flatnonzero(counts):
        group_sizes[bucket_starts[byte]], group_members[bucket_starts[byte]] = (
            int(counts[byte]),
            buckets[byte].tolist(),
        )

    while group_members:
        members = group_members.pop()
        if members is None:
            continue
        current_group = len(group_members)
        # Parents keyed by group. A parent followed by n consecutive copies of the prefix is in the first n layers.
        parents: dict[int, list[int]] = {}
        layers, last_parent, depth = [parents], None, 0
        for suffix in members:
            if group_ids[suffix] != current_group:
                continue
            parent = suffix - 1
            while (parent_group := group_ids[parent]) >= current_group:
                parent = previous_smaller[parent]
            previous_smaller[suffix] = parent
            if parent != last_parent:
                last_parent, depth = parent, 0
                if parent_group in parents:
                    parents[parent_group].append(parent)
                else:
                    parents[parent_group] = [parent]
            else:
                depth += 1
                if depth == len(layers):
                    layers.append({})
                layers[depth].setdefault(parent_group, []).append(parent)
        for layer in layers:
            for to_move in layer.values():
                parent_group = group_ids[to_move[0]]
                if parent_group >= 0 and (
                    num_remaining := group_sizes[parent_group] - len(to_move)
                ):
                    new_group = parent_group + num_remaining
                    (
                        group_sizes[parent_group],
                        group_sizes[new_group],
                        group_members[new_group],
                    ) = (num_remaining, len(to_move), to_move)
                    for parent in to_move:
                        group_ids[parent] = new_group
    return group_ids, previous_smaller


def _induce_suffix_order(
    group_ids: list[int], previous_smaller: list[int]
) -> list[int]:
    """Scan the array from the empty suffix up, placing the suffixes whose Lyndon prefix ends just before each entry."""
    length = len(previous_smaller)
    order = [length] * (length + 1)
    next_offset = [1] * length
    for sorted_suffix in order:
        suffix = sorted_suffix - 1
        while (group_id := group_ids[suffix]) >= 0:
            order[group_id + next_offset[group_id]] = suffix
            next_offset[group_id] += 1
            group_ids[suffix] = -1
            suffix = previous_smaller[suffix]
    return order[1:]
