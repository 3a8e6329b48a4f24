"""Test whether a short string looks like uniformly random symbols of its encoding.

Each test returns a p-value under the null hypothesis that the string is random. Generated keys
therefore have p-values spread over [0, 1], while words, names and counters have p-values near 0.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}

_SYMBOL_INDICES = {
    name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()
}
_MIN_P_VALUE = 1e-300


def infer_encoding(text: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the text, or None."""
    characters = set(text)
    return next(
        (
            name
            for name, symbols in _SYMBOL_INDICES.items()
            if characters <= symbols.keys()
        ),
        None,
    )


def randomness_p_value(text: str, encoding: str) -> float:
    """Run all randomness tests and combine their p-values using Fisher's method."""
    alphabet = ENCODINGS[encoding]
    symbols = [_SYMBOL_INDICES[encoding][character] for character in text]
    p_values = (
        symbol_uniformity_p_value(symbols, len(alphabet)),
        class_uniformity_p_value(text, alphabet),
        runs(symbols, len(alphabet)),
        serial_correlation_p_value(symbols),
    )
    statistic = -2 * sum(math.log(max(p_value, _MIN_P_VALUE)) for p_value in p_values)
    return chi_squared_tail(statistic, 2 * len(p_values))


def symbol_uniformity_p_value(symbols: Sequence[int], alphabet_size: int) -> float:
    """Run Pearson's chi-squared test that all symbols of the alphabet are equally likely."""
    sum_of_squares = sum(count * count for count in Counter(symbols).values())
    return chi_squared_tail(
        sum_of_squares * alphabet_size / len(symbols) - len(symbols), alphabet_size - 1
    )


def class_uniformity_p_value(text: str, alphabet: str) -> float:
    """Run Pearson's chi-squared test on character class frequencies.

    The classes are uppercase letters, lowercase vowels, lowercase consonants and everything else.
    A short string has too few samples to test the full alphabet, but enough for these classes.
    """
    observed = Counter(map(_classify_character, text))
    class_sizes = Counter(map(_classify_character, alphabet))
    expected = {
        char_class: len(text) * size / len(alphabet)
        for char_class, size in class_sizes.items()
    }
    statistic = sum(
        (observed[char_class] - mean) ** 2 / mean
        for char_class, mean in expected.items()
    )
    return chi_squared_tail(statistic, len(expected) - 1)


def runs(symbols: Sequence[int], alphabet_size: int) -> float:
    """Return the Wald-Wolfowitz runs test p-value, splitting the alphabet at its midpoint."""
    in_upper_half = [2 * symbol >= alphabet_size for symbol in symbols]
    count = len(in_upper_half)
    upper_count = sum(in_upper_half)
    mean = 2 * upper_count * (count - upper_count) / count + 1
    variance = (mean - 1) * (mean - 2) / (count - 1)
    if variance <= 0:
        return 2.0 ** (1 - count)
    observed = 1 + sum(left != right for left, right in pairwise(in_upper_half))
    return _two_sided_p_value(max(abs(observed - mean) - 0.5, 0) / math.sqrt(variance))


def serial_correlation_p_value(symbols: Sequence[int]) -> float:
    """Test the cyclic serial correlation between adjacent symbols (Knuth, TAOCP 3.3.2)."""
    count, total = len(symbols), sum(symbols)
    scaled_variance = count * sum(symbol * symbol for symbol in symbols) - total * total
    if not scaled_variance:
        return 0.0
    sum_of_products = sum(
        left * right for left, right in pairwise([*symbols, symbols[0]])
    )
    correlation = (count * sum_of_products - total * total) / scaled_variance
    std_dev = math.sqrt(count * (count - 3) / (count + 1)) / (count - 1)
    return _two_sided_p_value((correlation + 1 / (count - 1)) / std_dev)


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability with ``dof`` degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (i + dof % 2 / 2 for i in range(dof // 2))
    series = sum(
        math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half)))


def _classify_character(character: str) -> tuple[bool, bool, bool]:
    return character.isupper(), character.islower(), character in "aeiou"


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
