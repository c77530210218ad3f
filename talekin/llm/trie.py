"""A double-array trie over byte strings (Aoe, 1989) that supports vectorized lookups."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

ROOT = 0
ABSENT = -1


class DoubleArrayTrie(NamedTuple):
    """A trie where `state` transitions on `byte` to `target = base[state] + byte` if `check[target] == state`."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\x01" + bytes(1023))
        search_start = 1
        queue = deque([(ROOT, 0, sorted(entries))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[state] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte = min(children)
            slot = occupied.find(0, max(search_start, min_byte))
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            # Skip free slots far behind the current one to keep the build time linear.
            search_start = max(search_start, slot - 512)
            occupied.extend(bytes(max(0, slot + 1024 - len(occupied))))
            base[state] = slot - min_byte
            for byte, group in children.items():
                child = base[state] + byte
                occupied[child], check[child] = 1, state
                queue.append((child, depth + 1, group))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, ABSENT), to_dense(value, ABSENT))

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the states that have a transition on their input byte, and their target states."""
        targets = self.base[states] + labels
        matched_indices = np.flatnonzero(self.check[targets] == states)
        return matched_indices, targets[matched_indices]
