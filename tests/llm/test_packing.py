"""Bucket lengths against every possible choice of them."""

import random
from itertools import combinations

from chartwright.llm import packing


def _padding(histogram, tops):
    return sum(n * (min(t for t in tops if t >= length) - length) for length, n in histogram.items())


def test_no_choice_of_buckets_pads_less():
    made = random.Random(1)
    for _ in range(60):
        histogram = {length: made.choice([1, 5, 1000]) for length in made.sample(range(60), made.randint(1, 10))}
        for buckets in (1, 2, 3, 5):
            tops = packing.bucket_lengths(histogram, buckets)
            assert len(tops) <= buckets and tops[-1] == max(histogram)
            others = combinations(sorted(histogram)[:-1], min(buckets, len(histogram)) - 1)
            assert _padding(histogram, tops) == min(_padding(histogram, [*x, max(histogram)]) for x in others)
