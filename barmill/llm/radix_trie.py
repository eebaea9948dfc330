"""A compressed radix (Patricia) trie over byte strings, for deduplicating texts within a task."""

from __future__ import annotations

import itertools
import pickle
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from barmill.sources import filesystem

# Approximate Python memory overhead per key (nodes and stats) and per item in KeyStats.members.
_KEY_OVERHEAD_BYTES = 600
_MEMBER_BYTES = 40


@dataclass(slots=True)
class KeyStats:
    """Aggregates for one distinct key: its smallest identifier, occurrence count and members."""

    smallest: int | tuple
    copies: int
    members: list

    def absorb(self, other: KeyStats) -> None:
        """Merge ``other`` into these stats in place."""
        self.smallest = min(self.smallest, other.smallest)
        self.copies += other.copies
        self.members += other.members


TrieEntry = tuple[bytes, KeyStats]


@dataclass(slots=True)
class _Node:
    label: bytes
    children: dict[int, _Node] = field(default_factory=dict)
    terminal: KeyStats | None = None


class RadixTrie:
    """A map from byte strings to :class:`KeyStats` that merges only byte-identical keys."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.n_keys = 0
        self.n_bytes = 0

    def insert(self, key: bytes, stats: KeyStats) -> None:
        """Insert ``stats`` under ``key``, merging with the existing entry if there is one."""
        node, pos = self._root, 0
        while pos < len(key):
            child = node.children.get(key[pos])
            if child is None:
                child = node.children[key[pos]] = _Node(key[pos:])
            elif not key.startswith(child.label, pos):
                prefix_length = _common_prefix_length(
                    child.label, memoryview(key)[pos:]
                )
                split_node = _Node(
                    child.label[:prefix_length], {child.label[prefix_length]: child}
                )
                child.label = child.label[prefix_length:]
                child = node.children[key[pos]] = split_node
            node, pos = child, pos + len(child.label)
        self.n_bytes += _MEMBER_BYTES * len(stats.members)
        if node.terminal is None:
            node.terminal = stats
            self.n_keys += 1
            self.n_bytes += _KEY_OVERHEAD_BYTES + len(key)
        else:
            node.terminal.absorb(stats)

    def __iter__(self) -> Iterator[TrieEntry]:
        stack = [(b"", self._root)]
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            if node.terminal is not None:
                yield key, node.terminal
            stack.extend((key, child) for child in node.children.values())


def merge_in_memory(
    entries: Iterable[TrieEntry], max_bytes: int
) -> Iterator[TrieEntry]:
    """Partially aggregate entries by key, flushing whenever the trie exceeds ``max_bytes``.

    The same key may be emitted more than once.
    """
    trie = RadixTrie()
    for key, stats in entries:
        trie.insert(key, stats)
        if trie.n_bytes > max_bytes:
            yield from trie
            trie = RadixTrie()
    yield from trie


def merge_with_spill(
    entries: Iterable[TrieEntry], max_bytes: int, spill_folder: str, depth: int = 0
) -> Iterator[TrieEntry]:
    """Fully aggregate entries by key in bounded memory. Keys must share a ``depth``-byte prefix.

    Whenever the trie exceeds ``max_bytes``, its largest subtree is spilled to a file. Each spilled
    subtree is merged recursively at the end, and may spill its own subtrees.
    """
    subtrees: dict[bytes, RadixTrie] = defaultdict(RadixTrie)
    spills: dict[bytes, _SpilledSubtree] = defaultdict(
        lambda: _SpilledSubtree(spill_folder)
    )
    used_bytes = 0
    for key, stats in entries:
        subtree = subtrees[key[depth : depth + 1]]
        used_bytes -= subtree.n_bytes
        subtree.insert(key, stats)
        used_bytes += subtree.n_bytes
        # Don't spill if only one key remains: reading it back would need just as much memory.
        while (
            used_bytes > max_bytes
            and sum(trie.n_keys for trie in subtrees.values()) > 1
        ):
            branch = max(subtrees, key=lambda branch_key: subtrees[branch_key].n_bytes)
            used_bytes -= subtrees[branch].n_bytes
            spills[branch].add(subtrees.pop(branch))
    for branch in list(subtrees):
        if branch in spills:
            spills[branch].add(subtrees.pop(branch))
        else:
            yield from subtrees.pop(branch)
    for spill in spills.values():
        yield from merge_with_spill(
            spill.drain(), max_bytes, spill_folder, len(spill.prefix)
        )


class _SpilledSubtree:
    """The spill files of one subtree. File names are unique to the task attempt."""

    def __init__(self, folder: str) -> None:
        self._store, self._folder = filesystem.get_filesystem(folder)
        self._store.create_dir(self._folder)
        self._files: list[tuple[str, int]] = []
        self.prefix: bytes | None = None

    def add(self, subtree: RadixTrie) -> None:
        """Write ``subtree`` to a new file and update ``prefix``, the common prefix of all keys."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with self._store.open_output_stream(path, buffer_size=2**20) as stream:
            for key, stats in subtree:
                prefix = key if self.prefix is None else self.prefix
                self.prefix = (
                    prefix
                    if key.startswith(prefix)
                    else key[: _common_prefix_length(prefix, key)]
                )
                pickle.dump((key, stats), stream)
        self._files.append((path, subtree.n_keys))

    def drain(self) -> Iterator[TrieEntry]:
        """Yield all spilled entries, deleting each file once it has been read."""
        for path, n_keys in self._files:
            with self._store.open_input_stream(path, buffer_size=2**20) as stream:
                yield from map(pickle.load, itertools.repeat(stream, n_keys))
            self._store.delete_file(path)


def _common_prefix_length(left: bytes, right: bytes | memoryview) -> int:
    mismatches = (
        pos for pos, (a, b) in enumerate(zip(left, right, strict=False)) if a != b
    )
    return next(mismatches, min(len(left), len(right)))
