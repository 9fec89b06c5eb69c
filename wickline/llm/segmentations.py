"""Sample distinct SentencePiece segmentations without replacement, using Gumbel top-k search.

Adding Gumbel noise to every path's log probability and taking the top k yields a sample without
replacement (Kool et al., 2019). A* search finds them without enumerating paths: each set of paths
is queued by its maximum perturbed score, sampled from its total probability. The search expands the
best set down to its best path and queues the branches along it, with scores truncated below it.

A perturbed score g is stored as the arrival time exp(-g). A truncated Gumbel sample is then the
parent's time plus an exponential delay whose rate is the set's probability.

Very long texts are searched in chunks. Each of the current top paths is extended by a separate
search, and its best extension inherits its arrival time, so the overall top paths are never pruned.
"""

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.expressions import or_empty
from wickline.llm.lattice import Lattice, PieceModel
from wickline.llm.workers import broadcast_tokenizer, rebatch_by_text_bytes

# Text bytes per lattice: the batch size for short texts and the chunk size for longer ones.
LATTICE_BYTES = 4 << 20

_SAMPLE_SCHEMA = (
    "sample int, piece_ids array<int>, log_probability double, log_inclusion double, "
    "lossless boolean"
)


class Segmentation(NamedTuple):
    piece_ids: np.ndarray
    log_probability: float
    log_inclusion: float


def sample_segmentations(
    documents: DataFrame,
    model: str,
    samples: int = 3,
    alpha: float = 0.5,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``samples`` distinct segmentations of each full ``text``, one row per sample.

    ``alpha`` smooths the model: near 0 all segmentations are equally likely. ``log_inclusion`` is
    the log probability that a segmentation is sampled, given the highest excluded perturbed score,
    so exp(log_probability - log_inclusion) is an unbiased importance weight. ``lossless`` indicates
    whether the pieces decode back to the text.

    Sampling depends only on ``seed``, the ``key`` column and the text, so retries and duplicate
    rows give identical results; null is a valid key. A text with fewer segmentations returns them
    all, and a null or empty text returns one empty segmentation. Memory use for a long text depends
    on its output and its longest unsplittable run. Other columns are ignored, and empty input gives
    an empty result.
    """
    file = broadcast_tokenizer(documents.sparkSession, model)

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_model = _model(file.value)
        for batch in rebatch_by_text_bytes(batches, LATTICE_BYTES):
            texts = batch["text"].to_pylist()
            sampled = draw(
                piece_model, texts, batch["seed"].to_pylist(), samples, alpha
            )
            yield _build_sample_batch(piece_model, key, batch["key"], texts, sampled)

    input_df = documents.select(
        F.col(key).alias("key"),
        F.xxhash64(F.lit(seed), key).alias("seed"),
        or_empty("text").cast("binary").alias("text"),
    )
    return input_df.mapInArrow(
        sample_batches, f"`{key}` {input_df.dtypes[0][1]}, {_SAMPLE_SCHEMA}"
    )


def decode_pieces(spark: SparkSession, piece_ids: Column | str, model: str) -> Column:
    """Decode piece ids to text, skipping control pieces and null ids. A null array gives null."""
    file = broadcast_tokenizer(spark, model)

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        piece_model = _model(file.value)
        texts = [
            piece_model.decode(ids.values) if ids.is_valid else None for ids in id_lists
        ]
        return pa.array(texts, pa.binary())

    return F.make_valid_utf8(decode_batch(piece_ids).cast("string"))


def draw(
    model: PieceModel,
    texts: Sequence[bytes],
    seeds: Sequence[int],
    samples: int,
    alpha: float,
) -> list[list[Segmentation]]:
    """Sample segmentations for a batch of texts, searching in lockstep to vectorize traversal."""
    short_texts = [
        b" " + text if 0 < len(text) <= LATTICE_BYTES else b"" for text in texts
    ]
    results = [
        search.results()
        for search in _search_lattice(
            Lattice(model, short_texts, alpha), seeds, samples
        )
    ]
    return [
        (
            result
            if len(text) <= LATTICE_BYTES
            else _sample_in_chunks(model, text, seed, samples, alpha)
        )
        for text, seed, result in zip(texts, seeds, results, strict=True)
    ]


def _search_lattice(
    lattice: Lattice, seeds: Sequence[int], samples: int
) -> list["_Search"]:
    searches = [_Search(lattice, number, seed) for number, seed in enumerate(seeds)]
    uniforms = np.empty(lattice.bounds[-1])
    for remaining in range(samples, 0, -1):
        starts = np.array([search.pop(uniforms) for search in searches])
        for search, suffix in zip(
            searches, lattice.descend(starts, uniforms), strict=True
        ):
            search.reach_goal(suffix, remaining)
    return searches


class _Arrival(NamedTuple):
    """A path and its arrival time. ``stretches`` is its chunks, or None for the best unsampled."""

    time: float
    stretches: list[np.ndarray] | None
    log_probability: float = 0.0


def _sample_in_chunks(
    model: PieceModel, text: bytes, seed: int, samples: int, alpha: float
) -> list[Segmentation]:
    rng = np.random.default_rng(seed % (1 << 64))

    def extend_beam(lattice: Lattice) -> Iterator[_Arrival]:
        for time, chunks, score in beam:
            prob = math.exp(score)
            (search,) = _search_lattice(
                lattice, [int(rng.integers(1 << 63))], samples if prob else 1
            )
            for relative_time, suffix, suffix_score in search.arrivals():
                delay = relative_time and (relative_time / prob if prob else math.inf)
                yield _Arrival(
                    time + delay, suffix and chunks + suffix, score + suffix_score
                )

    beam, threshold = [_Arrival(rng.standard_exponential(), [])], math.inf
    for chunk in model.stretches(text, LATTICE_BYTES):
        arrivals = sorted(
            extend_beam(Lattice(model, [chunk], alpha)), key=lambda x: x.time
        )
        paths = [arrival for arrival in arrivals if arrival.stretches]
        excluded = paths[samples:] + [
            arrival for arrival in arrivals if not arrival.stretches
        ]
        beam, threshold = paths[:samples], min(
            [threshold, *(arrival.time for arrival in excluded)]
        )
    return [
        Segmentation(
            np.concatenate(chunks),
            score,
            _log_inclusion_probability(score + math.log(threshold)),
        )
        for _, chunks, score in beam
    ]


class _Branch(NamedTuple):
    """Paths that match a sampled path up to ``step`` and then use an edge not in ``taken``."""

    time: float
    path: int
    step: int
    prefix_probability: float
    taken: tuple[int, ...]


class _Search:
    """Search state for one text: the priority queue and the paths sampled so far."""

    def __init__(self, lattice: Lattice, number: int, seed: int) -> None:
        self._lattice = lattice
        self._start, self._end = lattice.bounds[number : number + 2]
        self._random = np.random.default_rng(seed % (1 << 64))
        self._queue: list[_Branch] = []
        self._found: list[tuple[np.ndarray, float]] = []
        self._times: list[float] = []
        self._time = self._random.standard_exponential()
        self._prefix: np.ndarray | None = np.empty(0, np.intp)

    def pop(self, uniforms: np.ndarray) -> int:
        """Pop the best branch, fill ``uniforms`` for its traversal and return the start offset."""
        if self._found:
            self._prefix = self._enter(heappop(self._queue)) if self._queue else None
        if self._prefix is None:
            return self._end
        self._random.random(out=uniforms[self._start : self._end])
        return self._start + self._lattice.length[self._prefix].sum()

    def reach_goal(self, suffix: np.ndarray, max_branches: int) -> None:
        """Record the completed path and queue up to ``max_branches`` of its best branches."""
        if self._prefix is None:
            return
        path = np.concatenate((self._prefix, suffix))
        prefix_len = len(self._prefix)
        edge_probs = self._lattice.probability[path]
        prefix_probs = np.concatenate(([1.0], edge_probs)).cumprod()
        branch_probs = prefix_probs[prefix_len:-1] * (1 - edge_probs[prefix_len:])
        inverse_delays = branch_probs / self._random.standard_exponential(
            len(branch_probs)
        )
        for _ in range(min(max_branches, len(inverse_delays))):
            best = int(inverse_delays.argmax())
            if inverse_delay := float(inverse_delays[best]):
                step, inverse_delays[best] = prefix_len + best, 0
                time = self._time + 1 / inverse_delay
                branch = _Branch(
                    time, len(self._found), step, prefix_probs[step], (path[step],)
                )
                heappush(self._queue, branch)
        self._found.append((path, float(np.log(edge_probs).sum())))
        self._times.append(self._time)

    def arrivals(self) -> Iterator[_Arrival]:
        """Yield the sampled paths and the best unsampled one, with times relative to the first."""
        for time, (path, score) in zip(self._times, self._found, strict=True):
            yield _Arrival(time - self._times[0], [self._lattice.piece[path]], score)
        if self._queue:
            yield _Arrival(self._queue[0].time - self._times[0], None)

    def results(self) -> list[Segmentation]:
        log_threshold = math.log(self._queue[0].time) if self._queue else math.inf
        return [
            Segmentation(
                self._lattice.piece[path],
                score,
                _log_inclusion_probability(score + log_threshold),
            )
            for path, score in self._found
        ]

    def _enter(self, branch: _Branch) -> np.ndarray:
        """Sample the edge that inherits the branch's score, requeue the rest, return the prefix."""
        self._time = branch.time
        edges = self._lattice.alternatives(branch.taken[0])
        probs = {
            e: self._lattice.probability[e] for e in edges if e not in branch.taken
        }
        best_edge = max(
            probs, key=lambda edge: probs[edge] / self._random.standard_exponential()
        )
        del probs[best_edge]
        if rate := float(branch.prefix_probability * sum(probs.values())):
            time = branch.time + self._random.standard_exponential() / rate
            heappush(
                self._queue,
                branch._replace(time=time, taken=(*branch.taken, best_edge)),
            )
        return np.append(self._found[branch.path][0][: branch.step], best_edge)


def _log_inclusion_probability(log_mean: float) -> float:
    """Compute log(1 - exp(-exp(log_mean))) without overflow or underflow."""
    return (
        log_mean
        if log_mean < -30
        else math.log(-math.expm1(-math.exp(min(log_mean, 30))))
    )


@lru_cache(maxsize=1)
def _model(file: bytes) -> PieceModel:
    return PieceModel(file)


def _build_sample_batch(
    model: PieceModel,
    key: str,
    keys: pa.Array,
    texts: list[bytes],
    sampled: list[list[Segmentation]],
) -> pa.RecordBatch:
    row_indices = [row for row, samples in enumerate(sampled) for _ in samples]
    id_lists, scores, log_inclusions = zip(
        *(sample for samples in sampled for sample in samples), strict=True
    )
    offsets = np.cumsum([0, *map(len, id_lists)], dtype=np.int32)
    return pa.record_batch(
        {
            key: keys.take(row_indices),
            "sample": pa.array(
                [n + 1 for samples in sampled for n in range(len(samples))], pa.int32()
            ),
            "piece_ids": pa.ListArray.from_arrays(offsets, np.concatenate(id_lists)),
            "log_probability": scores,
            "log_inclusion": log_inclusions,
            "lossless": [
                model.decode(ids) == texts[row_indices[i]]
                for i, ids in enumerate(id_lists)
            ],
        }
    )
