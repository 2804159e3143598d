import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from kneepoint.llm.arrays import mix64
from kneepoint.llm.recompression import (
    find_anchors,
    recompress,
    decompose_windows,
    compute_window_digests,
)
from kneepoint.llm.substring_dedup import dedup_substrings
from tests.llm.corpus import to_multiset, prose, split_words


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [tuple(split_words(text)) for _, text in rows]
    window_counts = Counter(
        w[i : i + window] for w in tokenized_docs for i in range(len(w) - window + 1)
    )
    results = []
    for (doc_id, _), words in zip(rows, tokenized_docs):
        starts = [
            i for i in range(len(words)) if window_counts[words[i : i + window]] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        spans = tuple((run[0], len(run)) for run in runs)
        results.append((doc_id, deduplicated_text, len(words), len(removed), spans))
    return results


def generate_repetitive_sequence(
    rng: random.Random, alphabet_size: int, num_segments: int
) -> list[int]:
    """Generate a mix of random segments, runs, periodic patterns and copies of earlier segments."""
    values = [0]
    for _ in range(num_segments):
        length = rng.randint(1, 90)
        start = rng.randrange(len(values))
        random_segment = rng.choices(range(alphabet_size), k=length)
        periodic_segment = (random_segment[: rng.randint(1, 5)] * 90)[:length]
        values += rng.choice(
            [random_segment, periodic_segment, values[start : start + length]]
        )
    return values


@pytest.mark.parametrize("window", [1, 2, 9, 35, 80])
@pytest.mark.parametrize("alphabet", [2, 1000])
def test_duplicate_windows_have_distinct_anchors_with_equal_keys(window, alphabet):
    values = generate_repetitive_sequence(random.Random(window), alphabet, 400)
    starts = np.arange(len(values) - window + 1)
    anchors = find_anchors(mix64(np.array(values, np.uint64) + 1), starts, window)
    window_to_anchor = np.repeat(
        np.arange(len(anchors.keys)), anchors.last - anchors.first + 1
    )
    assert len(window_to_anchor) == len(starts)
    seen = {}
    for start, anchor in enumerate(window_to_anchor):
        previous_anchors = seen.setdefault(tuple(values[start : start + window]), [])
        assert all(
            prev != anchor and anchors.keys[prev] == anchors.keys[anchor]
            for prev in previous_anchors[-1:]
        )
        previous_anchors.append(anchor)


@pytest.mark.parametrize("window", [1, 2, 3, 9, 35, 80])
@pytest.mark.parametrize("alphabet", [2, 1000])
def test_window_digests_match_iff_words_are_equal(window, alphabet):
    rng = random.Random(window)
    values = generate_repetitive_sequence(rng, alphabet, 400)
    words = mix64(np.array(values, np.uint64) + 1)
    starts = np.arange(len(values) - window + 1)
    digests = compute_window_digests(words, starts, window)
    windows = [tuple(values[start : start + window]) for start in starts]
    for digest in digests.tolist():
        assert len(set(digest)) == len(set(windows)) == len(set(zip(digest, windows)))
    sampled_starts = np.array(sorted(rng.sample(range(len(starts)), 50)))
    assert np.array_equal(
        compute_window_digests(words, sampled_starts, window),
        digests[:, sampled_starts],
    )


def test_long_window_decomposes_into_few_symbols():
    words = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    assert len(list(decompose_windows(words, np.array([7]), 90_000))) < 100


def test_digests_avoid_polynomial_hash_collision_on_thue_morse_sequence():
    parities = np.array([i.bit_count() % 2 for i in range(4096)], np.uint64)
    digests = compute_window_digests(mix64(parities + 1), np.array([0, 2048]), 2048)
    assert (digests[:, 0] != digests[:, 1]).all()


def test_recompression_levels_shrink_and_anchors_are_sparse():
    words = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    sizes = [len(level.names) for level in recompress(words, 3)]
    assert np.allclose(np.divide(sizes[1:], sizes[:-1]), 0.75, atol=0.02)
    assert len(find_anchors(words, np.arange(49_000), 35).keys) < 49_000 / 8


@pytest.mark.parametrize("window", [3, 35])
def test_dedup_matches_brute_force(documents, window):
    rng = random.Random(5)
    words = [f"w{value}" for value in generate_repetitive_sequence(rng, 500, 600)]
    boundaries = sorted(rng.sample(range(len(words)), 150))
    texts = [
        rng.choice(" \n\t").join(words[a:b]) for a, b in zip(boundaries, boundaries[1:])
    ]
    long_doc_words = prose("long", 100_000)
    shared_words = prose("shared", 35)
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[-35:]),
        " ".join(long_doc_words[:34]),
        " ".join(shared_words).upper(),
    ]
    texts += [
        None,
        None,
        "",
        " ",
        "short  copy",
        "short  copy",
        "é\u00a0é " * 35,
        "same " * 36,
    ]
    rows = [*enumerate(texts), (None, texts[0] + " end"), (1, "same id")]
    rows += [(7, " ".join(shared_words))] * 2
    result_rows = dedup_substrings(documents(rows).repartition(3), window).collect()
    actual = ((*row[:-1], tuple(map(tuple, row.spans))) for row in result_rows)
    assert to_multiset(actual) == to_multiset(reference_substring_dedup(rows, window))
