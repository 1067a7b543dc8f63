"""A linear-chain conditional random field over word shapes (Lafferty et al., 2001).

A word shape maps uppercase letters to ``X``, other letters to ``x`` and digits to ``d``, and keeps
punctuation. Features come from the shapes of a word and its neighbours, never the words themselves,
so the model retains none of its training data. Numbers are often written in groups, so a word
without letters also has features for the total digit count of the number it belongs to.

Each line of text is one sequence, and all sequences in a batch are vectorised with numpy. Long
lines are split into chunks that are also vectorised, and still decode to the globally best path.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from rewardlens.llm.arrays import TokenizedTexts, concat_ranges

OUTSIDE_LABEL = 0
CHUNK_WORDS = 256

_CONTEXT_OFFSETS = (-1, 0, 1)
# Minimum fraction of training words in which a feature must occur.
_MIN_FEATURE_FREQUENCY = 3e-4
_SHAPE_BYTES = np.frombuffer(
    re.sub(rb"[0-9]", b"d", re.sub(rb"[a-z\x80-\xff]", b"x", bytes(range(256)))),
    np.uint8,
).copy()
_SHAPE_BYTES[ord("A") : ord("Z") + 1] = ord("X")
_BRACKET_TRANSLATION = str.maketrans("[{<]}>", "((()))")
_CLOSING_PUNCTUATION = ".,;:!?"
_MAX_DIGITS = 20
# Prefix for features that apply only to the current word. Using this many as context features
# too would teach the model that values are never adjacent.
_OWN = "own"


def extract_shape_features(shape: str) -> set[str]:
    """Return the features of a word shape. The empty shape pads both ends of a line.

    If the word is part of a number, its shape ends with a space and that number's digit count.
    """
    shape, _, number_digits = shape.translate(_BRACKET_TRANSLATION).partition(" ")
    stripped = shape.rstrip(_CLOSING_PUNCTUATION) or shape
    num_digits = stripped.count("d")
    short_shape = re.sub(r"(.)\1+", r"\1", stripped.lower())
    alnum_shape = re.sub("[^dx]+", "-", short_shape).strip("-")
    return {
        f"outline {short_shape[:16]}",
        f"shape {re.sub('x+', 'x', stripped)[:20]}",
        f"digits {min(num_digits, _MAX_DIGITS)}",
        f"digit groups {min(short_shape.count('d'), 6)} many digits {num_digits > 6}",
        f"letter groups {min(short_shape.count('x'), 4)}",
        f"letters {any(char in stripped for char in 'xX')} digits {num_digits > 0}",
        f"starts {short_shape[:1]}",
        f"ends {shape[-1:]}",
        *(f"has {char}" for char in set(short_shape)),
        f"{_OWN} skeleton {alnum_shape[:16]}",
        *(f"{_OWN} part {short_shape[i : i + 3]}" for i in range(len(short_shape) - 1)),
        *(
            f"{_OWN} number of over {count} digits"
            for count in range(int(number_digits or 0))
        ),
    }


class ShapeSequences:
    """A batch of texts encoded as one sequence of word shapes per line."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts(texts, _SHAPE_BYTES)
        codes, unique_hashes = pd.factorize(words.hashes())
        example_idx = np.empty(len(unique_hashes), np.int64)
        example_idx[codes] = np.arange(len(codes))
        raw_shapes = (
            words.data[words.starts[i] : words.ends[i]].tobytes() for i in example_idx
        )

        line_breaks = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        bounds = np.unique(np.append(line_breaks, 0))
        starts, lengths = bounds[:-1], np.diff(bounds)
        self.shapes = [
            *_add_number_shapes(list(map(bytes.decode, raw_shapes)), codes, starts),
            "",
        ]
        prev_codes = np.roll(codes, 1)
        next_codes = np.roll(codes, -1)
        prev_codes[starts] = next_codes[starts + lengths - 1] = len(self.shapes) - 1
        self.context = (prev_codes, codes, next_codes)
        self.firsts, self.lengths = starts, lengths

    def steps(self) -> list[np.ndarray]:
        """Return the word indices at each timestep, across all sequences that are long enough."""
        return _indices_by_timestep(self.firsts, self.lengths)


@dataclass
class CrfModel:
    """A CRF with BIO labels: 0 is outside, 2k + 1 begins a span of type k, 2k + 2 continues it."""

    kinds: Sequence[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def design(self, shapes: Sequence[str]) -> np.ndarray:
        """Build the binary design matrix, with a row per shape and a column per known feature."""
        matrix = np.zeros((len(shapes), len(self.features)), np.float32)
        for row, shape in enumerate(shapes):
            matrix[
                row,
                [
                    self.features[f]
                    for f in extract_shape_features(shape)
                    if f in self.features
                ],
            ] = 1
        return matrix

    def scores(self, sequences: ShapeSequences) -> np.ndarray:
        """Return the emission score for each word and label."""
        shapes = sequences.shapes
        blocks = [
            self.design(shapes[i : i + 4096]) @ self.weights
            for i in range(0, len(shapes), 4096)
        ]
        return _emission_scores(np.concatenate(blocks, axis=1), sequences)

    def best_labels(
        self, sequences: ShapeSequences, chunk_words: int = CHUNK_WORDS
    ) -> np.ndarray:
        """Return the most likely labels for each sequence, using Viterbi decoding.

        Every ``chunk_words``-th word of a sequence is a chunk boundary. The best scores between
        consecutive boundaries are computed for all chunks at once, leaving a short sequence of
        boundaries to decode. Given the boundary labels, each chunk is decoded independently.
        """
        scores = self.scores(sequences)
        transitions = self.transitions
        labels = np.zeros(len(scores), np.int64)
        num_chunks = (sequences.lengths - 1) // chunk_words
        chunk_starts = np.repeat(
            sequences.firsts, num_chunks
        ) + chunk_words * concat_ranges(0 * num_chunks, num_chunks)
        transfer_scores = _segment_transfer_scores(
            scores, transitions, chunk_starts, chunk_words
        )
        for start, transfer in zip(chunk_starts, transfer_scores):
            transfer += scores[start, :, None] - scores[start, OUTSIDE_LABEL]
            scores[start + chunk_words] = transfer.max(axis=0)

        tail_offsets = num_chunks * chunk_words
        _viterbi(
            scores,
            transitions,
            _indices_by_timestep(
                sequences.firsts + tail_offsets, sequences.lengths - tail_offsets
            ),
            labels,
        )
        for start, transfer in zip(chunk_starts[::-1], transfer_scores[::-1]):
            labels[start] = transfer[:, labels[start + chunk_words]].argmax()
        scores[chunk_starts + 1] += transitions[labels[chunk_starts]]
        scores[chunk_starts + chunk_words - 1] += transitions.T[
            labels[chunk_starts + chunk_words]
        ]
        _viterbi(
            scores,
            transitions,
            _indices_by_timestep(
                chunk_starts + 1, np.full(len(chunk_starts), chunk_words - 1)
            ),
            labels,
        )
        return labels

    def spans(self, sequences: ShapeSequences) -> Iterator[tuple[int, str, int, int]]:
        """Yield each predicted span's row, type, and start and end byte offsets within the row."""
        words = sequences.words
        labels = self.best_labels(sequences)
        has_next = sequences.context[2] != len(sequences.shapes) - 1
        for first in np.flatnonzero(labels % 2):
            last = first
            while has_next[last] and labels[last + 1] == labels[first] + 1:
                last += 1
            row = np.searchsorted(words.bounds, first, "right") - 1
            start, end = (
                np.array([words.starts[first], words.ends[last]]) - words.offsets[row]
            )
            yield row, self.kinds[labels[first] // 2], start, end


def fit(
    sequences: ShapeSequences,
    labels: np.ndarray,
    span_types: Sequence[str],
    epochs: int = 80,
    l2_penalty: float = 0.05,
) -> CrfModel:
    """Train a CRF by maximising the L2-regularised log-likelihood with Adagrad.

    Rare features are dropped, so the words that had them teach the model how to handle unseen
    shapes.
    """
    feature_counts = Counter()
    for shape, count in zip(
        sequences.shapes, np.bincount(np.concatenate(sequences.context[1:])) / 2
    ):
        feature_counts.update(dict.fromkeys(extract_shape_features(shape), count))
    names = sorted(
        name
        for name, count in feature_counts.items()
        if count >= _MIN_FEATURE_FREQUENCY * len(labels)
    )
    num_labels = 1 + 2 * len(span_types)
    weights = np.zeros((len(_CONTEXT_OFFSETS), len(names), num_labels), np.float32)
    model = CrfModel(
        span_types,
        dict(zip(names, range(len(names)))),
        weights,
        np.zeros((num_labels, num_labels), np.float32),
    )
    design = model.design(sequences.shapes)
    timesteps = sequences.steps()
    is_word_only = np.array([name.startswith(_OWN) for name in names], bool)
    context_designs = np.array(
        [design * ~is_word_only if offset else design for offset in _CONTEXT_OFFSETS]
    )

    observed_transitions = np.zeros((num_labels, num_labels))
    for indices in timesteps[1:]:
        np.add.at(observed_transitions, (labels[indices - 1], labels[indices]), 1)
    parameters = (model.weights, model.transitions)
    accumulators = [np.full(parameter.shape, 1e-6) for parameter in parameters]
    for _ in range(epochs if len(labels) else 0):
        scores = _emission_scores(design @ model.weights, sequences)
        errors, expected_transitions = compute_marginals(
            scores, model.transitions, timesteps
        )
        errors[np.arange(len(labels)), labels] -= 1
        errors_by_shape = [
            [np.bincount(codes, error, len(design)) for error in errors.T]
            for codes in sequences.context
        ]
        gradients = (
            (errors_by_shape @ context_designs).transpose(0, 2, 1),
            expected_transitions - observed_transitions,
        )
        for parameter, gradient, accumulator in zip(
            parameters, gradients, accumulators
        ):
            gradient += l2_penalty * parameter
            accumulator += gradient**2
            parameter -= 0.5 * gradient / np.sqrt(accumulator)
    return model


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, timesteps: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts using forward-backward."""
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
    transition_potentials = np.exp(transitions)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    normalizers = np.empty((len(potentials), 1))
    for step, indices in enumerate(timesteps):
        unnormalized = potentials[indices] * (
            forward[indices - 1] @ transition_potentials if step else 1
        )
        normalizers[indices] = unnormalized.sum(axis=1, keepdims=True)
        forward[indices] = unnormalized / normalizers[indices]
    pair_sums = np.zeros(transition_potentials.shape)
    for indices in reversed(timesteps[1:]):
        message = potentials[indices] * backward[indices] / normalizers[indices]
        backward[indices - 1] = message @ transition_potentials.T
        pair_sums += forward[indices - 1].T @ message
    return forward * backward, pair_sums * transition_potentials


def _add_number_shapes(
    shapes: list[str], codes: np.ndarray, line_starts: np.ndarray
) -> list[str]:
    """Append shapes tagged with their number's total digit count, updating ``codes`` in place.

    A number is a run of words without letters, ended by closing punctuation or the end of a line.
    """
    is_number_part = np.array(["x" not in shape.lower() for shape in shapes], bool)
    ends_number = np.array(
        [shape[-1] in _CLOSING_PUNCTUATION for shape in shapes], bool
    )
    digit_counts = np.array([shape.count("d") for shape in shapes], np.int64)
    part_idx = np.flatnonzero(is_number_part[codes])
    part_codes = codes[part_idx]
    starts_number = (
        (np.diff(part_idx, prepend=-2) > 1)
        | np.isin(part_idx, line_starts)
        | np.roll(ends_number[part_codes], 1)
    )
    number_ids = np.cumsum(starts_number)
    total_digits = (
        np.bincount(number_ids, digit_counts[part_codes])
        .astype(np.int64)
        .clip(max=_MAX_DIGITS)
    )
    new_codes, unique_keys = pd.factorize(total_digits[number_ids] << 32 | part_codes)
    codes[part_idx] = len(shapes) + new_codes
    return shapes + [
        f"{shapes[key & 0xFFFFFFFF]} {key >> 32}" for key in unique_keys.tolist()
    ]


def _indices_by_timestep(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    sorted_starts = starts[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    return [sorted_starts[:count] + step for step, count in enumerate(batch_sizes)]


def _viterbi(
    scores: np.ndarray,
    transitions: np.ndarray,
    timesteps: Sequence[np.ndarray],
    labels: np.ndarray,
) -> None:
    """Decode the sequences indexed by ``timesteps``, writing the best paths into ``labels``."""
    trellis = []
    for indices in timesteps:
        step_scores = np.ascontiguousarray(scores.take(indices, axis=0).T)
        if trellis:
            step_scores += (
                trellis[-1][:, None, : len(indices)] + transitions[:, :, None]
            ).max(axis=0)
            step_scores -= step_scores[OUTSIDE_LABEL].copy()
        trellis.append(step_scores)
    next_labels = np.empty(0, np.int64)
    for indices, step_scores in zip(reversed(timesteps), reversed(trellis)):
        step_scores[:, : len(next_labels)] += transitions.take(next_labels, axis=1)
        labels[indices] = next_labels = step_scores.argmax(axis=0)


def _segment_transfer_scores(
    scores: np.ndarray,
    transitions: np.ndarray,
    chunk_starts: np.ndarray,
    chunk_words: int,
) -> np.ndarray:
    """Return each chunk's best score from every start label to every label ``chunk_words`` later.

    Paths from different start labels usually converge quickly. After that their scores differ only
    by constant offsets, so only one path needs to be tracked.
    """
    best = transitions[:, :, None] + np.ascontiguousarray(scores[chunk_starts + 1].T)
    offsets = np.zeros_like(best[:, :1])
    for step in range(2, chunk_words + 1) if len(chunk_starts) else ():
        offsets += best[:, [OUTSIDE_LABEL]]
        best -= best[:, [OUTSIDE_LABEL]]
        if (best[1:] == best[0]).all():
            best = best[:1]
        next_best = best[:, 0, None] + transitions[0, :, None]
        for prev_label in range(1, len(transitions)):
            np.maximum(
                next_best,
                best[:, prev_label, None] + transitions[prev_label, :, None],
                out=next_best,
            )
        best = next_best + np.ascontiguousarray(scores[chunk_starts + step].T)
    return (best + (offsets - offsets[OUTSIDE_LABEL])).transpose(2, 0, 1).copy()


def _emission_scores(
    scores_by_shape: np.ndarray, sequences: ShapeSequences
) -> np.ndarray:
    return sum(
        table.take(codes, axis=0)
        for table, codes in zip(scores_by_shape, sequences.context)
    )
