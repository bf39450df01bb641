"""Every passage that counts is found, whatever its changed words."""

from itertools import combinations

import pyarrow as pa
import pytest

from premia.llm import decontamination as search


def counted(equal, size, least_words=13, item_share=0.8):
    """Whether a stretch of the item, scored word by word, holds enough equal words."""
    best, found = 0, 0
    for a in range(len(equal)):
        score = same = 0
        for e in equal[a:]:
            score, same = score + (1 if e else -3), same + e
            if score > best or score == best and same > found:
                best, found = score, same
    return found >= min(least_words, item_share * size)


@pytest.mark.parametrize("size", range(1, 21))
def test_all_patterns_of_changed_words(size):
    index = search.SeedIndex.build(pa.table({"item_id": [7], "text": [" ".join(f"w{k}" for k in range(size))]}), 13, 0.8)
    texts, want = [], []
    for n_changed in range(min(size, 6) + 1):
        for changed in combinations(range(size), n_changed):
            texts.append("before " + " ".join("other" if k in changed else f"w{k}" for k in range(size)) + " after")
            want.append(counted([k not in changed for k in range(size)], size))
    got = set()
    for low in range(0, len(texts), 5000):
        got |= {low + found[0] for found in search.find_passages(pa.array(texts[low : low + 5000]), index, 13, 0.8)}
    assert got == {k for k, found in enumerate(want) if found}


def test_few_masks_are_needed():
    assert len(search.long_masks(13)) <= 6 and len(search.long_masks(8)) <= 3
