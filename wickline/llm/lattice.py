"""SentencePiece vocabularies and the segmentation lattice for a batch of texts."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

# Processing is vectorized across runs. With this many runs or fewer, plain loops are faster.
FEW_RUNS = 16

# This byte never occurs in UTF-8, so no piece can contain it.
_SEPARATOR = b"\xff"
_ROOT = 1
_NORMALIZATION_PROBE = "  A ﬁ\t"


class PieceModel:
    """Vocabulary of a SentencePiece model with byte fallback and identity normalization.

    Unigram scores are log probabilities. BPE scores only rank the pieces, so they are converted
    to log probabilities by applying Zipf's law to that ranking.
    """

    def __init__(self, file: bytes) -> None:
        model = SentencePieceProcessor(model_proto=file)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        expected = f" {_NORMALIZATION_PROBE}".replace(" ", "▁")
        if (
            model.unk_id() in self.byte_ids
            or model.normalize(_NORMALIZATION_PROBE) != expected
        ):
            raise ValueError(
                "the model must have byte fallback and identity normalization"
            )

        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        vocab = {
            piece: model.id_to_piece(piece).replace("▁", " ").encode()
            for piece in normal_ids
        }
        self._index(vocab)
        vocab |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self._surfaces = pa.array(
            [vocab.get(piece, b"") for piece in ids], pa.large_binary()
        )
        self.lengths = pc.binary_length(self._surfaces).to_numpy().astype(np.int32)

        self.scores = np.array([model.get_score(piece) for piece in ids])
        if (self.scores == self.scores.round()).all():
            frequency = 1 / (
                1 + np.argsort(np.argsort(-self.scores[normal_ids], kind="stable"))
            )
            self.scores[normal_ids] = np.log(frequency / frequency.sum())

    def decode(self, ids: np.ndarray | pa.Array) -> bytes:
        """Decode piece ids to bytes, removing the leading space added during encoding."""
        surfaces = self._surfaces.take(ids)
        size = (
            np.frombuffer(surfaces.buffers()[1], np.int64)[len(surfaces)]
            if len(ids)
            else 0
        )
        return (
            surfaces.buffers()[2][:size].to_pybytes().removeprefix(b" ")
            if size
            else b""
        )

    def stretches(self, text: bytes, size: int) -> Iterator[bytes]:
        """Prepend a space and yield chunks of ``size`` bytes, extended to the next forced boundary."""
        text, start = b" " + text if text else text, 0
        while start < len(text):
            end = start + size
            while (
                end < len(text) and not self.always_cut[text[end - 1] << 8 | text[end]]
            ):
                end += 1
            yield text[start:end]
            start = end

    def _index(self, vocab: dict[int, bytes]) -> None:
        """Build a byte trie (0 is the dead state) and record which byte pairs occur within pieces."""
        prefixes = sorted(
            {text[:end] for text in vocab.values() for end in range(len(text) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes, _ROOT)}
        self.trie = np.zeros((len(states) + 1) << 8, np.int32)
        for prefix in prefixes[1:]:
            self.trie[states[prefix[:-1]] << 8 | prefix[-1]] = states[prefix]
        self.piece_of_state = np.full(len(states) + 1, -1, np.int32)
        self.piece_of_state[[states[text] for text in vocab.values()]] = list(vocab)
        self.always_cut = np.ones(1 << 16, bool)
        byte_pairs = [a << 8 | b for text in vocab.values() for a, b in pairwise(text)]
        self.always_cut[byte_pairs] = False


class Lattice:
    """Segmentation lattice whose nodes are byte positions and whose edges are pieces.

    A path's weight is exp(alpha * the sum of its scores). Every path crosses the forced boundaries
    that no piece spans, such as those between words. The runs between boundaries are deduplicated,
    so each distinct run is stored once. ``probability`` is each edge's fraction of the total weight
    of all paths from its source node, which makes it an exact search heuristic.
    """

    def __init__(self, model: PieceModel, texts: Sequence[bytes], alpha: float) -> None:
        self.bounds = np.cumsum([0, *map(len, texts)])
        run_bytes, run_bounds = self._find_runs(
            model, np.frombuffer(b"".join(texts), np.uint8)
        )
        self._find_edges(model, run_bytes)
        self._weigh_edges(alpha * model.scores[self.piece], run_bounds)

    def alternatives(self, edge: int) -> range:
        """Return all edges with the same source node as ``edge``."""
        node = self._source[edge]
        return range(self._first[node], self._first[node + 1])

    def descend(self, starts: np.ndarray, uniforms: np.ndarray) -> list[np.ndarray]:
        """Sample a path through each text from its position in ``starts``, vectorized across runs.

        ``uniforms`` holds one uniform random number per byte of the texts.
        """
        position = np.maximum(self._cuts[:-1], np.repeat(starts, self._runs_per_text))
        end, shift = self._cuts[1:], self._shift
        sampled = np.full(self.bounds[-1], -1, np.int32)
        while len(active := np.flatnonzero(position < end)) > FEW_RUNS:
            position = position[active]
            end = end[active]
            shift = shift[active]
            edge = self._first[position + shift]
            draw = uniforms[position]
            pending = np.flatnonzero(draw >= self._cumulative[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[draw[pending] >= self._cumulative[edge[pending]]]
            sampled[position] = edge
            position += self.length[edge]
        for run in active:
            self._descend_run(
                int(position[run]), int(end[run]), int(shift[run]), uniforms, sampled
            )
        visited = np.flatnonzero(sampled >= 0)
        edges = sampled[visited].astype(np.intp)
        return np.split(edges, np.searchsorted(visited, self.bounds[1:-1]))

    def _descend_run(
        self,
        position: int,
        end: int,
        shift: int,
        uniforms: np.ndarray,
        sampled: np.ndarray,
    ) -> None:
        first_edge = self._first.data
        cumulative = self._cumulative.data
        length = self.length.data
        while position < end:
            edge = first_edge[position + shift]
            draw = uniforms.item(position)
            while draw >= cumulative[edge]:
                edge += 1
            sampled[position] = edge
            position += length[edge]

    def _find_runs(
        self, model: PieceModel, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of the distinct runs, each ending in a separator, and their offsets."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = model.always_cut[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[self.bounds] = True
        self._cuts = np.flatnonzero(is_boundary)
        self._runs_per_text = np.diff(np.searchsorted(self._cuts, self.bounds))
        dtype = pa.large_binary()
        buffers = [None, pa.py_buffer(self._cuts), pa.py_buffer(data)]
        runs = pa.Array.from_buffers(
            dtype, len(self._cuts) - 1, buffers
        ).dictionary_encode()
        terminated = pc.binary_join_element_wise(
            runs.dictionary, pa.scalar(b"", dtype), pa.scalar(_SEPARATOR, dtype)
        )
        run_bounds = np.concatenate(
            ([0], pc.binary_length(terminated).to_numpy().cumsum())
        )
        self._shift = run_bounds[runs.indices.to_numpy()] - self._cuts[:-1]
        return (
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8, run_bounds[-1]),
            run_bounds,
        )

    def _find_edges(self, model: PieceModel, run_bytes: np.ndarray) -> None:
        """Walk the trie from every node, storing each node's edges contiguously, longest first."""
        nodes = np.arange(len(run_bytes))
        states = np.full(len(run_bytes), _ROOT)
        degree = np.zeros(len(run_bytes), np.intp)
        matches = []
        while len(nodes):
            states = model.trie[states << 8 | run_bytes[len(matches) :][nodes]]
            active = np.flatnonzero(states)
            nodes, states = nodes[active], states[active]
            pieces = model.piece_of_state[states]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append((nodes[terminal], pieces[terminal]))
            degree[nodes[terminal]] += 1
        unmatched = np.flatnonzero(degree == 0)
        matches.append((unmatched, model.byte_ids[run_bytes[unmatched]]))
        degree[unmatched] = 1

        self._degree, self._first = degree, np.concatenate(([0], degree.cumsum()))
        self._source = np.repeat(np.arange(len(run_bytes)), degree)
        self.piece, next_slot = np.empty(self._first[-1], np.int32), self._first.copy()
        for nodes, pieces in reversed(matches):
            self.piece[next_slot[nodes]] = pieces
            next_slot[nodes] += 1
        self.length = model.lengths[self.piece]

    def _weigh_edges(self, scores: np.ndarray, run_bounds: np.ndarray) -> None:
        """Compute edge probabilities with a backward pass summing the path weights from each node."""
        log_beta = np.zeros(len(self._first))
        target = self._source + self.length
        starts = run_bounds[:-1]
        nodes = run_bounds[1:] - 2
        while len(nodes) > FEW_RUNS:
            degree = self._degree[nodes]
            offsets = degree.cumsum() - degree
            node_index = np.repeat(np.arange(len(nodes)), degree)
            edges = (self._first[nodes] - offsets)[node_index] + np.arange(
                len(node_index)
            )
            log_beta[nodes] = np.logaddexp.reduceat(
                scores[edges] + log_beta[target[edges]], offsets
            )
            active = nodes > starts
            starts, nodes = starts[active], nodes[active] - 1
        for start, last in zip(starts.tolist(), nodes.tolist(), strict=True):
            _compute_backward_sums(
                range(last, start - 1, -1), self._first, target, scores, log_beta
            )

        # Renormalize per node: rounding error in long sums leaves the totals slightly off 1.
        log_probs = scores + log_beta[target] - log_beta[self._source]
        log_probs[self._first[run_bounds[1:] - 1]] = 0
        weights = np.exp(log_probs, out=log_probs)
        self.probability = weights / np.bincount(self._source, weights)[self._source]
        self._cumulative = self.probability.copy()
        edges = self._first[:-1] + 1
        ends = self._first[1:] - 1
        self._cumulative[ends] = 1
        while len(active := np.flatnonzero(edges < ends)):
            edges, ends = edges[active], ends[active]
            self._cumulative[edges] += self._cumulative[edges - 1]
            edges += 1


def _compute_backward_sums(nodes: range, *arrays: np.ndarray) -> None:
    """Compute one run's backward sums in place, using the same operations as ``np.logaddexp``."""
    first_edge, target, scores, log_beta = map(memoryview, arrays)
    for node in nodes:
        total = -math.inf
        for edge in range(first_edge[node], first_edge[node + 1]):
            term = scores[edge] + log_beta[target[edge]]
            if term > total:
                total, term = term, total
            total += math.log1p(math.exp(term - total))
        log_beta[node] = total
