"""The exact search within a cluster, against all pairs and on pages of one template."""

import random
import time

import numpy as np
import pytest

from premia.llm.near_copies import link_sets


def by_all_pairs(sets, percent):
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_links_equal_all_pairs(percent):
    draw = random.Random(percent)
    for _ in range(60):
        base = [{draw.randrange(60) for _ in range(draw.randint(1, 40))} for _ in range(4)]
        sets = []
        for _ in range(draw.randint(1, 40)):
            own = set(draw.choice(base))
            for _ in range(draw.randint(0, 4)):
                own ^= {draw.randrange(60)}
            sets.append(own or {1})
        got = link_sets([np.array(sorted(s), dtype=np.uint64) for s in sets], percent)
        want = by_all_pairs(sets, percent)
        assert [got.tolist().index(x) for x in got] == [want.index(x) for x in want]


def test_pages_of_a_template_just_below_the_limit():
    # 100 shingles each, 88 in common with every other page: a similarity of 0.79.
    common = np.arange(88, dtype=np.uint64)
    times = []
    for n in (5_000, 20_000):
        sets = [np.concatenate((common, np.arange(100 + 12 * k, 112 + 12 * k, dtype=np.uint64))) for k in range(n)]
        began = time.process_time()
        assert len(set(link_sets(sets, 80).tolist())) == n
        times.append(time.process_time() - began)
    assert times[1] < 10 * max(times[0], 0.1), times
