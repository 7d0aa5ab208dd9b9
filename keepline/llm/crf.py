"""Linear-chain conditional random field (CRF) for word labelling, using spelling features and label transitions."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keepline.llm.batches import (
    counts_to_offsets,
    positions_within_runs,
    splitmix64_mix,
)

FEATURE_BITS = 17
MAX_NGRAM = 3
MAX_AFFIX = 4

_PREFIX, _SUFFIX = np.uint64(1), np.uint64(2)


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-word label marginals and the expected label transition counts.

    ``potentials`` has one row per word of the concatenated sequences, whose sizes are given by ``lengths``. Both it
    and ``transitions`` are in linear space, not log space. Words are packed by time step so that each step is
    vectorised across all sequences.
    """
    positions = positions_within_runs(lengths)
    offsets = counts_to_offsets(np.bincount(positions))
    rank_by_length = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = offsets[positions] + np.repeat(rank_by_length, lengths)
    steps = [slice(start, stop) for start, stop in pairwise(offsets.tolist())]
    step_pairs = [
        (slice(prev.start, prev.start + step.stop - step.start), step)
        for prev, step in pairwise(steps)
    ]

    emissions = np.empty_like(potentials)
    emissions[packed_indices] = potentials
    ones = np.ones((len(transitions), 1))
    forward = emissions / (emissions @ ones)
    for prev, step in step_pairs:
        unscaled = (forward[prev] @ transitions) * emissions[step]
        scale = unscaled @ ones
        forward[step] = unscaled / scale
        emissions[step] /= scale

    backward = np.ones_like(emissions)
    pair_sums = np.zeros_like(transitions)
    for prev, step in reversed(step_pairs):
        message = emissions[step] * backward[step]
        backward[prev] = message @ transitions.T
        pair_sums += forward[prev].T @ message
    return (forward * backward)[packed_indices], pair_sums * transitions


@dataclass(frozen=True)
class WordSequences:
    """Dictionary-encoded word sequences: ``codes`` index into ``vocabulary``; ``lengths`` holds the sequence sizes."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class WordCrf:
    """Word-level CRF with ``weights`` indexed by [label, hashed feature] and ``transitions`` by [from, to] label."""

    lexicons: Sequence[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        lexicons: Sequence[pa.Array],
        batches: Iterator[tuple[WordSequences, np.ndarray]],
        learning_rate: float = 0.2,
        l2_penalty: float = 0.05,
    ) -> Self:
        """Maximise the L2-regularised conditional likelihood with AdaGrad, one step per (sequences, labels) batch.

        There is one label per lexicon.
        """
        n_labels = len(lexicons)
        model = cls(
            lexicons,
            np.zeros((n_labels, 2**FEATURE_BITS), dtype=np.float32),
            np.zeros((n_labels, n_labels)),
        )
        weight_grad_sq = np.ones_like(model.weights)
        transition_grad_sq = np.ones_like(model.transitions)
        for sequences, labels in batches:
            word_ids, feature_ids = model._features(sequences.vocabulary)
            emission_grad, transition_grad = model._expectations(
                sequences, word_ids, feature_ids
            )
            emission_grad[np.arange(len(labels)), labels] -= 1
            successors = np.flatnonzero(positions_within_runs(sequences.lengths))
            np.subtract.at(
                transition_grad, (labels[successors - 1], labels[successors]), 1
            )

            active_ids, feature_ids = np.unique(feature_ids, return_inverse=True)
            word_grads = [
                np.bincount(sequences.codes, column, len(sequences.vocabulary))
                for column in emission_grad.T
            ]
            weight_grad = np.stack(
                [np.bincount(feature_ids, column[word_ids]) for column in word_grads]
            )
            weight_grad += l2_penalty * model.weights[:, active_ids]
            weight_grad_sq[:, active_ids] += weight_grad**2
            model.weights[:, active_ids] -= (
                learning_rate * weight_grad / np.sqrt(weight_grad_sq[:, active_ids])
            )
            transition_grad_sq += transition_grad**2
            model.transitions[:] -= (
                learning_rate * transition_grad / np.sqrt(transition_grad_sq)
            )
        return model

    def marginals(self, sequences: WordSequences) -> np.ndarray:
        """Return the marginal probability of each label, one row per word."""
        return self._expectations(sequences, *self._features(sequences.vocabulary))[0]

    def _expectations(
        self, sequences: WordSequences, word_ids: np.ndarray, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        vocab_size = len(sequences.vocabulary)
        scores = np.stack(
            [
                np.bincount(word_ids, weights[feature_ids], vocab_size)
                for weights in self.weights
            ],
            axis=1,
        )
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        return forward_backward(
            potentials[sequences.codes], sequences.lengths, np.exp(self.transitions)
        )

    def _features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract lexicon, character n-gram, prefix and suffix features as parallel arrays of word and feature IDs."""
        features = []
        for label, lexicon in enumerate(self.lexicons):
            in_lexicon = np.flatnonzero(pc.is_in(vocabulary, lexicon))
            features.append(
                (in_lexicon, np.full(len(in_lexicon), label, dtype=np.uint64))
            )

        lengths = pc.utf8_length(vocabulary).to_numpy()
        code_points = np.frombuffer(
            "".join(vocabulary.to_pylist()).encode("utf-32-le"), dtype="<u4"
        ).astype(np.uint64)
        char_to_word = np.repeat(np.arange(len(vocabulary)), lengths)
        offsets = counts_to_offsets(lengths)
        remaining_chars = offsets[char_to_word + 1] - np.arange(len(code_points))
        ngram_hashes = np.zeros_like(code_points)
        for n in range(1, MAX_AFFIX + 1):
            ngram_hashes = splitmix64_mix(ngram_hashes + np.roll(code_points, 1 - n))
            if n <= MAX_NGRAM:
                within_word = remaining_chars >= n
                features.append((char_to_word[within_word], ngram_hashes[within_word]))
            long_enough = np.flatnonzero(lengths >= n)
            features.append(
                (
                    long_enough,
                    splitmix64_mix(ngram_hashes[offsets[long_enough]] + _PREFIX),
                )
            )
            features.append(
                (
                    long_enough,
                    splitmix64_mix(
                        ngram_hashes[offsets[long_enough + 1] - n] + _SUFFIX
                    ),
                )
            )
        word_ids, hashes = (np.concatenate(arrays) for arrays in zip(*features))
        return word_ids, hashes.view(np.int64) & (2**FEATURE_BITS - 1)
