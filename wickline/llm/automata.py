"""Minimal weighted acyclic automata that map short word sequences to their counts.

An arc's weight is the total count of the sequences that pass through it, so an automaton also
stores the count of every prefix. States are grouped into layers by their depth from the start
state, and each operation is vectorized over a whole layer.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

END = -1
WORD_TYPE = pa.large_binary()
_ARC_DTYPE = np.dtype([("label", np.int32), ("target", np.int32), ("weight", np.int64)])


class Phrases(NamedTuple):
    """Dictionary-encoded phrases.

    ``symbols[k, n]`` is the ``alphabet`` index of word k of phrase n, or ``END`` for padding.
    """

    alphabet: pa.Array
    symbols: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array, width: int) -> "Phrases":
        words = lists.flatten().cast(WORD_TYPE).dictionary_encode()
        symbols = np.full((len(lists), width), END, np.int32)
        symbols[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
            words.indices
        )
        return cls(words.dictionary, symbols.T)

    def to_lists(self) -> pa.Array:
        rows = self.symbols.T
        words = self.alphabet.take(rows[rows != END]).cast(pa.binary())
        return pa.ListArray.from_arrays(_offsets((rows != END).sum(axis=1)), words)


class Layer(NamedTuple):
    """The out-degree of each state in a layer, and the arcs sorted by source state and label."""

    fanouts: np.ndarray
    arcs: np.ndarray

    def leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each outgoing arc's source as an index into ``states``, along with the arcs."""
        fanouts = self.fanouts[states]
        source_idx = np.repeat(np.arange(len(states)), fanouts)
        shift = _offsets(self.fanouts)[states] - _offsets(fanouts)[:-1]
        return source_idx, self.arcs.take(
            np.arange(len(source_idx)) + shift[source_idx]
        )


@dataclass(frozen=True)
class CountAutomaton:
    """A layered automaton of phrase counts.

    Labels are indices into the sorted ``alphabet``. The first layer contains only the start state.
    """

    alphabet: pa.Array
    layers: list[Layer]

    @classmethod
    def of(cls, phrases: Phrases, counts: np.ndarray) -> "CountAutomaton":
        """Build an automaton from one or more phrases, which need not be sorted."""
        no_bounds = Phrases(phrases.alphabet[:0], phrases.symbols[:, :0])
        ((_, automaton),) = cls.by_range(phrases, counts, no_bounds)
        return automaton

    @classmethod
    def by_range(
        cls, phrases: Phrases, counts: np.ndarray, bounds: Phrases
    ) -> Iterator[tuple[int, "CountAutomaton"]]:
        """Range-partition phrases by ascending ``bounds`` and yield ``(partition id, automaton)``.

        Partition n holds the phrases at or above exactly n bounds. Empty partitions are skipped.
        """
        alphabet, label_maps = _merge_alphabets([phrases.alphabet, bounds.alphabet])
        symbols = np.hstack(
            [label_maps[0][phrases.symbols], label_maps[1][bounds.symbols]]
        )
        keys, bound_keys = np.split(_sort_keys(symbols, len(alphabet)), [len(counts)])
        order = np.argsort(keys)
        split_points = [0, *np.searchsorted(keys, bound_keys, sorter=order), len(order)]
        for range_id, (start, stop) in enumerate(pairwise(split_points)):
            if len(rows := order[start:stop]):
                yield range_id, cls._from_sorted(
                    alphabet, symbols.take(rows, axis=1), counts[rows]
                )

    @classmethod
    def union(
        cls, automata: Sequence["CountAutomaton"], min_weight: int = 0
    ) -> "CountAutomaton":
        """Merge automata by subset construction, summing weights and pruning below ``min_weight``.

        The first and last arcs of a layer are never pruned. Only their prefixes can extend into an
        adjacent range, which may hold the rest of their weight.
        """
        alphabet, label_maps = _merge_alphabets(
            [automaton.alphabet for automaton in automata]
        )
        # Per automaton, parallel arrays of union states and the input state that each one contains.
        frontier = [(np.zeros(1, np.int64), np.zeros(1, np.int32))] * len(automata)
        trie = []
        for layers in zip(*(automaton.layers for automaton in automata), strict=True):
            arc_keys, arcs = [], []
            for layer, labels, (subsets, states) in zip(
                layers, label_maps, frontier, strict=True
            ):
                source_idx, out_arcs = layer.leaving(states)
                arc_keys.append(
                    subsets[source_idx] * len(alphabet) + labels[out_arcs["label"]]
                )
                arcs.append(out_arcs)
            offsets, arcs = _offsets(list(map(len, arcs))), np.concatenate(arcs)
            keys, inverse = np.unique(np.concatenate(arc_keys), return_inverse=True)
            weights = np.zeros(len(keys), np.int64)
            np.add.at(weights, inverse, arcs["weight"])

            keep_mask = weights >= min_weight
            keep_mask[:1] = keep_mask[-1:] = True
            trie.append(
                (*np.divmod(keys[keep_mask], len(alphabet)), weights[keep_mask])
            )
            retained_idx = np.flatnonzero(keep_mask[inverse])
            state_ids = np.cumsum(keep_mask) - 1
            by_automaton = np.split(
                retained_idx, np.searchsorted(retained_idx, offsets[1:-1])
            )
            frontier = [
                (state_ids[inverse[idx]], arcs["target"][idx]) for idx in by_automaton
            ]
        return cls._minimal(alphabet, trie)

    def compose(self, queries: Phrases) -> np.ndarray:
        """Look up each phrase's count (0 if absent) by composition with its linear acceptor."""
        n_labels = len(self.alphabet) + 1
        labels = (
            pc.index_in(queries.alphabet, self.alphabet)
            .fill_null(n_labels - 1)
            .to_numpy()
        )
        active = np.arange(queries.symbols.shape[1])
        counts = np.zeros_like(active)
        states = np.zeros_like(active)
        for depth, (layer, symbols) in enumerate(
            zip(self.layers, queries.symbols, strict=True)
        ):
            has_word = symbols[active] != END
            active = active[has_word]
            query_keys = (
                states[has_word].astype(np.int64) * n_labels + labels[symbols[active]]
            )
            sources = np.repeat(np.arange(len(layer.fanouts)), layer.fanouts)
            arc_keys = sources * n_labels + layer.arcs["label"]
            arc_idx = np.searchsorted(arc_keys, query_keys)
            matched = np.append(arc_keys, END)[arc_idx] == query_keys
            counts[active] = 0
            active = active[matched]
            arcs = layer.arcs.take(arc_idx[matched])
            counts[active], states = self._ending_with(depth, arcs), arcs["target"]
        return counts

    def prefixes(self) -> tuple[Phrases, np.ndarray]:
        """Return every prefix and the total count of the phrases that start with it."""
        paths, arcs = zip(*self._unfold(), strict=True)
        return (
            Phrases(self.alphabet, np.hstack(paths)),
            np.concatenate(arcs)["weight"].copy(),
        )

    def phrases(self) -> tuple[Phrases, np.ndarray]:
        """Return every stored phrase and its count."""
        paths, arcs = zip(*self._unfold(), strict=True)
        counts = np.concatenate(
            [self._ending_with(*layer) for layer in enumerate(arcs)]
        )
        return (
            Phrases(self.alphabet, np.hstack(paths)[:, counts > 0]),
            counts[counts > 0],
        )

    def to_bytes(self) -> bytes:
        """Serialize as downcast integer columns, which compress far better than packed arcs."""
        lengths = pc.binary_length(self.alphabet).to_numpy()
        word_bytes = self.alphabet.buffers()[2].to_pybytes()
        layers = [
            [
                _downcast(column)
                for column in (fanouts, *(arcs[name] for name in _ARC_DTYPE.names))
            ]
            for fanouts, arcs in self.layers
        ]
        return zstandard.compress(
            pickle.dumps((_downcast(lengths), word_bytes, layers)), 1
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountAutomaton":
        """Deserialize ``to_bytes`` output. Only use on data from another task of the same job."""
        lengths, word_bytes, layers = pickle.loads(zstandard.decompress(data))
        layers = [
            Layer(fanouts.astype(np.int64), _build_arcs(*rest))
            for fanouts, *rest in layers
        ]
        return cls(_build_binary_array(lengths, word_bytes), layers)

    @classmethod
    def _from_sorted(
        cls, alphabet: pa.Array, symbols: np.ndarray, counts: np.ndarray
    ) -> "CountAutomaton":
        """Build from sorted phrases, each sharing its common prefix's arcs with the previous one."""
        has_diverged = np.arange(len(counts)) == 0
        states, trie = np.zeros(len(counts), np.int32), []
        for labels in symbols:
            has_diverged[1:] |= labels[1:] != labels[:-1]
            runs = np.flatnonzero(has_diverged)
            is_word = labels[runs] != END
            arc_rows = runs[is_word]
            trie.append(
                (
                    states[arc_rows],
                    labels[arc_rows],
                    np.add.reduceat(counts, runs)[is_word],
                )
            )
            states = np.cumsum(has_diverged & (labels != END), dtype=np.int32) - 1
        return cls._minimal(alphabet, trie)

    @classmethod
    def _minimal(
        cls, alphabet: pa.Array, trie: list[tuple[np.ndarray, ...]]
    ) -> "CountAutomaton":
        """Minimize a trie bottom-up by merging states with identical outgoing arcs.

        ``trie`` holds the sources, labels and weights of each layer. Arc n leads to state n of the
        next layer.
        """
        is_used = np.zeros(len(alphabet), bool)
        for _, labels, _ in trie:
            is_used[labels] = True
        used = np.flatnonzero(is_used)
        label_map = np.empty(len(alphabet), np.int32)
        label_map[used] = np.arange(len(used))

        layers, targets = [], 0
        for depth, (sources, labels, weights) in reversed(list(enumerate(trie))):
            fanouts = np.bincount(
                sources, minlength=len(trie[depth - 1][0]) if depth else 1
            )
            states = _build_binary_array(
                fanouts * _ARC_DTYPE.itemsize,
                _build_arcs(label_map[labels], targets, weights),
            )
            register = states.dictionary_encode()
            targets = register.indices.to_numpy()
            fanouts = (
                pc.binary_length(register.dictionary).to_numpy() // _ARC_DTYPE.itemsize
            )
            arcs = np.frombuffer(
                register.dictionary.buffers()[2] or b"", _ARC_DTYPE, fanouts.sum()
            )
            layers.insert(0, Layer(fanouts, arcs))
        return cls(alphabet.take(used), layers)

    def _unfold(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each layer, yield the symbols and last arc of every path from the start state."""
        paths = np.full((len(self.layers), 1), END, np.int32)
        states = np.zeros(1, np.int32)
        for depth, layer in enumerate(self.layers):
            source_idx, arcs = layer.leaving(states)
            paths = paths.take(source_idx, axis=1)
            states = arcs["target"]
            paths[depth] = arcs["label"]
            yield paths, arcs

    def _ending_with(self, depth: int, arcs: np.ndarray) -> np.ndarray:
        """Return each arc's weight minus the total outgoing weight of its target state."""
        if depth + 1 == len(self.layers):
            return arcs["weight"]
        fanouts, next_arcs = self.layers[depth + 1]
        out_weights = np.diff(_offsets(next_arcs["weight"])[_offsets(fanouts)])
        return arcs["weight"] - out_weights[arcs["target"]]


def _merge_alphabets(
    alphabets: Sequence[pa.Array],
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the sorted union of the alphabets, and an old-to-new index mapping for each."""
    words = pa.chunked_array(alphabets).dictionary_encode().combine_chunks()
    order = pc.array_sort_indices(words.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    label_maps = np.split(
        ranks[words.indices.to_numpy()], _offsets(list(map(len, alphabets)))[1:-1]
    )
    pa.default_memory_pool().release_unused()
    return words.dictionary.take(order), [
        np.append(labels, np.int32(END)) for labels in label_maps
    ]


def _sort_keys(symbols: np.ndarray, n_labels: int) -> np.ndarray:
    """Encode each phrase as an integer key that preserves lexicographic order."""
    keys = np.zeros(symbols.shape[1], np.int64)
    key_range = 1
    for labels in symbols:
        if key_range * (n_labels + 1) >= 2**63:
            distinct, keys = np.unique(keys, return_inverse=True)
            key_range = len(distinct)
        keys = keys * (n_labels + 1) + (labels - END)
        key_range = key_range * (n_labels + 1)
    return keys


def _build_arcs(
    labels: np.ndarray, targets: np.ndarray | int, weights: np.ndarray
) -> np.ndarray:
    arcs = np.empty(len(labels), _ARC_DTYPE)
    arcs["label"], arcs["target"], arcs["weight"] = labels, targets, weights
    return arcs


def _build_binary_array(lengths: np.ndarray, content: bytes | np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(_offsets(lengths)), pa.py_buffer(content)]
    return pa.Array.from_buffers(WORD_TYPE, len(lengths), buffers)


def _offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
