"""Statistical tests of whether a token is a random string over an encoding's alphabet.

Each test returns a p-value under the null hypothesis that the token is random, and Fisher's method
combines them. Words, paths and identifiers get very small p-values; keys do not.
"""

import math
from collections import Counter
from itertools import pairwise
from statistics import StatisticsError, correlation
from string import ascii_lowercase, ascii_uppercase, digits

# Each encoding's alphabet split into character classes, smallest alphabets first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_lowercase, ascii_uppercase),
    "base64": (digits + "+/", ascii_lowercase, ascii_uppercase),
    "base64url": (digits + "-_", ascii_lowercase, ascii_uppercase),
}
_ALPHABETS = {name: frozenset("".join(classes)) for name, classes in ENCODINGS.items()}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None.

    A token with a single character class, such as a long word or number, gives no evidence of an
    encoding and also returns None.
    """
    chars = set(token)
    for name, classes in ENCODINGS.items():
        if chars <= _ALPHABETS[name]:
            return (
                name
                if sum(not chars.isdisjoint(char_class) for char_class in classes) > 1
                else None
            )
    return None


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the combined p-value of the randomness tests, using Fisher's method."""
    classes = ENCODINGS[encoding]
    alphabet = "".join(classes)
    char_to_class = {
        char: i for i, char_class in enumerate(classes) for char in char_class
    }
    class_ids = [char_to_class[char] for char in token]
    p_values = [
        uniformity_p_value(Counter(map(alphabet.index, token)), [1] * len(alphabet)),
        uniformity_p_value(
            Counter(class_ids), [len(char_class) for char_class in classes]
        ),
        runs_p_value(class_ids),
        serial_correlation_p_value([alphabet.index(char) for char in token]),
    ]
    statistic = -2 * sum(math.log(max(p_value, 1e-300)) for p_value in p_values)
    return chi_squared_tail(statistic, 2 * len(p_values))


def uniformity_p_value(counts: Counter, weights: list[int]) -> float:
    """Run Pearson's chi-squared test that cell ``i`` is drawn in proportion to ``weights[i]``."""
    total = counts.total()
    statistic = (
        sum(n * n / weights[cell] for cell, n in counts.items()) * sum(weights) / total
        - total
    )
    return chi_squared_tail(statistic, len(weights) - 1)


def runs_p_value(class_ids: list[int]) -> float:
    """Run the two-sided Wald-Wolfowitz runs test, generalized to any number of classes."""
    n = len(class_ids)
    sum_squares, sum_cubes = (
        sum(count**power for count in Counter(class_ids).values()) for power in (2, 3)
    )
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n * n * max(n - 1, 1))
    if variance <= 0:
        return 1.0
    num_runs = 1 + sum(a != b for a, b in pairwise(class_ids))
    return _two_sided_normal_tail(
        (num_runs - (n + 1 - sum_squares / n)) / math.sqrt(variance)
    )


def serial_correlation_p_value(values: list[int]) -> float:
    """Run a two-sided test for lag-1 autocorrelation."""
    try:
        autocorrelation = correlation(values[:-1], values[1:])
    except StatisticsError:  # Correlation is undefined for constant input.
        return 0.0
    return _two_sided_normal_tail(
        (autocorrelation + 1 / (len(values) - 1)) * math.sqrt(len(values))
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper tail probability, computed from its finite series."""
    half_stat = statistic / 2
    if half_stat <= 0:
        return 1.0
    powers = [dof / 2 - step for step in range(1, dof // 2 + 1)]
    series = sum(
        math.exp(p * math.log(half_stat) - half_stat - math.lgamma(p + 1))
        for p in powers
    )
    return min(series + dof % 2 * math.erfc(math.sqrt(half_stat)), 1.0)


def _two_sided_normal_tail(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
