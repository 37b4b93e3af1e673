"""A single shard of an n-gram trie, stored in a file that tasks memory-map.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). Each level stores the children of every node in the previous level, sorted by word id.
Pointers to those ranges are monotonic, as are the ids once each range is offset by the preceding
value, so both are Elias-Fano encoded. A child is found by successor search for its id relative to
its context's base offset. Each node stores one quantised value.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from weirlake.llm.arrays import (
    apply_in_chunks,
    offsets,
    run_indices,
    run_offsets,
    radix_argsort,
)
from weirlake.llm.elias_fano import EliasFano, PackedInts

# Low word-id bits per level in the sort key, so paths sort in one pass for any vocabulary size.
_GROUPING_BITS = (20, 14, 9)


def encode_level(
    parent_count: int, parents: np.ndarray, words: np.ndarray, values: np.ndarray
) -> dict[str, bytes]:
    """Encode one trie level. Nodes must be sorted by parent and word."""
    pointers = offsets(np.bincount(parents, minlength=parent_count))
    is_first_child = np.diff(parents, prepend=-1) > 0
    deltas = np.where(is_first_child, words + 1, np.diff(words, prepend=0))
    return {
        "pointers": EliasFano.encode(pointers),
        "words": EliasFano.encode(offsets(deltas)),
        "values": PackedInts.encode(values),
    }


def write_trie(location: str, levels: Sequence[dict[str, bytes]]) -> int:
    """Write the levels and return their size in bytes. Idempotent across task retries."""
    filesystem, path = _resolve_filesystem(location)
    table = pa.Table.from_pylist(levels)
    temp_path = f"{path}.draft-{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(temp_path, path)
    return table.nbytes


class Trie:
    """Reader for a stored trie. Locally mounted files are memory-mapped; others are read in full."""

    def __init__(self, location: str):
        filesystem, path = _resolve_filesystem(location)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            table = pa.ipc.open_file(source).read_all()
        self._levels = [
            _TrieLevel(
                *(memoryview(column[depth].as_buffer()) for column in table.columns)
            )
            for depth in range(len(table))
        ]

    def path_sums(self, paths: Sequence[np.ndarray]) -> np.ndarray:
        """Sum the node values along each path. ``paths`` holds one array of word ids per level."""
        order = _grouping_order(paths)
        sums = np.empty_like(order)
        sums[order] = self.grouped_path_sums([words[order] for words in paths])
        return sums

    def grouped_path_sums(self, paths: Sequence[np.ndarray]) -> np.ndarray:
        """Compute ``path_sums`` without sorting, for paths that are already grouped by prefix."""
        return apply_in_chunks(self._walk, *paths)

    def _walk(self, *paths: np.ndarray) -> np.ndarray:
        """Sum the values along each path. Adjacent paths share lookups for their common prefix."""
        is_new_prefix = np.arange(len(paths[0])) == 0
        bounds = np.array([0, len(is_new_prefix)])
        nodes, sums = np.zeros((2, 1), dtype=np.int64)
        for level, words in zip(self._levels, paths):
            is_new_parent = is_new_prefix.copy()
            is_new_prefix[1:] |= words[1:] != words[:-1]
            bounds = np.flatnonzero(np.append(is_new_prefix, True))
            parent_indices = np.cumsum(is_new_parent.take(bounds[:-1])) - 1
            nodes = nodes.take(parent_indices)
            sums = sums.take(parent_indices)
            next_words = words.take(bounds[:-1])
            active = _existing_node_indices(nodes)
            nodes[active] = level.children(nodes[active], next_words[active])
            matched = _existing_node_indices(nodes)
            sums[matched] += level.values[nodes[matched]]
        return sums.repeat(np.diff(bounds))


class _TrieLevel:
    def __init__(self, pointers: memoryview, words: memoryview, values: memoryview):
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(words)
        self.values = PackedInts(values)

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each word's child node, or -1 if missing. Input should be grouped by parent."""
        bounds = run_offsets(parents)
        contexts = parents[bounds[:-1]]
        context_indices = run_indices(np.diff(bounds))
        starts = self._pointers[contexts]
        stops = self._pointers[contexts + 1]
        targets = self._words[starts][context_indices] + words + 1
        positions, is_match = self._words.successor(
            targets, (starts[context_indices] + 1, stops[context_indices] + 1)
        )
        return np.where(is_match, positions - 1, -1)


def _existing_node_indices(nodes: np.ndarray) -> np.ndarray | slice:
    """Return the indices of existing nodes, or a full slice if all exist, to avoid a gather."""
    is_present = nodes >= 0
    return slice(None) if is_present.all() else np.flatnonzero(is_present)


def _grouping_order(paths: Sequence[np.ndarray]) -> np.ndarray:
    """Return a sort order that approximately groups paths by prefix.

    Sorting on low bits groups most paths because frequent words have small ids. If another path
    splits a group, the only cost is a repeated lookup.
    """
    return radix_argsort(
        *(words & (2**bits - 1) for words, bits in zip(paths, _GROUPING_BITS))
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if not re.match(r"\w+:/", location):
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
