"""Prefix filtering with token combinations: any two sets with high Jaccard similarity share a signature.

Tokens are sorted by ascending frequency. A rare token is a signature by itself. Frequent tokens would generate too
many candidates, so they are used only in pairs, and very frequent ones in triples; the prefix is extended to
compensate (Wang et al., "Local Similarity Search for Unstructured Text", 2016). Each frequency class is
hash-partitioned into subclasses and combinations are formed within a subclass, which keeps their number proportional
to the set size.

A prefix with n tokens in a subclass of k-token combinations has a *coverage* of n - k + 1 there: a set with none of
these combinations is missing at least that many tokens. A prefix ends once its coverage exceeds the number of tokens
a similar set can be missing.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor

# Maximum token frequency (number of sets) for single-token signatures and for pair signatures.
CLASS_LIMITS = (32, 1024)


def signatures(
    tokens: Sequence[int],
    frequencies: Sequence[int],
    set_size: int,
    threshold: Fraction,
) -> dict[int, bool]:
    """Return a mapping from each signature of a set to whether it is *indexed*.

    ``tokens`` holds those of the set's ``set_size`` tokens that also occur in other sets, sorted by ``frequencies``
    and then by value. For any two similar sets, an indexed signature of the smaller is also a signature of the other.
    """
    min_match_size = math.ceil(threshold * set_size)
    # Matching a larger set requires more overlap than matching a smaller one, so the indexed prefix is shorter.
    indexed_coverage = (
        set_size - math.ceil(2 * threshold / (1 + threshold) * set_size) + 1
    )
    index_level = _choose_subclass_level(set_size, threshold)
    is_indexed: dict[int, bool] = {}
    for level in range(
        _choose_subclass_level(min_match_size, threshold), index_level + 1
    ):
        for coverage, signature in _iter_prefix_signatures(
            tokens, frequencies, set_size - len(tokens), level
        ):
            if coverage > set_size - min_match_size + 1:
                break
            is_indexed[signature] = (
                level == index_level and coverage <= indexed_coverage
            )
    return is_indexed


def _choose_subclass_level(set_size: int, threshold: Fraction) -> int:
    """Return the highest level at which ``2 ** level`` subclasses per class still allow enough coverage.

    At level -1, every token is a signature by itself.
    """
    return (math.ceil(threshold * set_size) // 6).bit_length() - 1


def _iter_prefix_signatures(
    tokens: Sequence[int], frequencies: Sequence[int], coverage: int, level: int
) -> Iterator[tuple[int, int]]:
    """Extend the prefix one token at a time, yielding the cumulative coverage with each new signature."""
    subclasses = defaultdict(list)
    for token, frequency in zip(tokens, frequencies, strict=True):
        num_extra_tokens = bisect_left(CLASS_LIMITS, frequency) if level >= 0 else 0
        if num_extra_tokens == 0:
            coverage += 1
            yield coverage, token
            continue
        subclass_tokens = subclasses[num_extra_tokens, token % 2**level]
        coverage += len(subclass_tokens) >= num_extra_tokens
        for extra_tokens in combinations(subclass_tokens, num_extra_tokens):
            yield coverage, reduce(xor, extra_tokens, token)
        subclass_tokens.append(token)
