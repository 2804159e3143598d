import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from kneepoint.llm import golay, queries
from kneepoint.llm.components import find_component_roots
from kneepoint.llm.simhash import drop_near_duplicates, find_fingerprint_links
from tests.llm.corpus import (
    to_multiset,
    prose,
    connected_component_ids,
    read_table_columns,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int = 4
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_words_have_one_or_six_codewords_and_share_one_within_hamming_distance_two():
    decoder = golay.GolayDecoder()
    # The code is linear, so testing the words below 2**11 (one per syndrome) covers all words.
    words = np.arange(2**11)
    word_indices, codewords = decoder.nearby(words)
    assert to_multiset(zip(np.bincount(word_indices).tolist())) == {
        (1,): 277,
        (6,): 1771,
    }
    for a, b in combinations(range(24), 2):
        neighbor_indices, neighbor_codewords = decoder.nearby(
            words ^ (1 << a | 1 << b) % 2**23
        )
        assert (
            len(
                set(
                    np.intersect1d(
                        word_indices << 12 | codewords,
                        neighbor_indices << 12 | neighbor_codewords,
                    )
                    >> 12
                )
            )
            == 2**11
        )


def test_tables_cover_every_four_bit_error_pattern():
    bit_to_block = np.repeat(np.arange(6), golay.BLOCK_BITS)
    for error_blocks in {*combinations(bit_to_block.tolist(), golay.MAX_ERRORS)}:
        assert any(
            not set(exact_blocks) & set(error_blocks)
            and sum(block in segment for block in error_blocks) <= 2
            for exact_blocks, segment in golay.tables()
        )


@pytest.mark.parametrize(("distance", "tile_side"), [(4, 8), (2, 256)])
def test_fingerprint_link_components_match_brute_force(spark, distance, tile_side):
    rng = random.Random(2)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(200)]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(2, 5)) for _ in range(300)
    ]
    unsigned = {
        *centres,
        *dense_cluster,
        *(flip_random_bits(centre, rng.randint(1, 6)) for centre in centres),
    }
    fingerprints = [value - 2**64 * (value >= 2**63) for value in unsigned]
    nodes = spark.createDataFrame(list(zip(fingerprints)), "node long")
    actual = find_component_roots(find_fingerprint_links(nodes, distance, tile_side))
    roots = connected_component_ids(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert to_multiset(actual) == to_multiset(
        pair for pair in zip(fingerprints, roots) if pair[0] != pair[1]
    )


def test_fingerprints_and_groups_match_brute_force(spark, corpus, lab):
    long_doc_words = prose("long", 70_000)
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É é",
        "é É",
        "a\u00a0b c\vd\fe f",
        "x y " * 9,
    ]
    rows = read_table_columns(lab, "documents", "doc_id", "text") + list(
        enumerate(edge_cases, 1000)
    )
    rows += [
        (2000, " ".join(long_doc_words)),
        (-5, "\n".join(long_doc_words[1:])),
        (None, "one"),
        (None, "no id"),
    ]
    rows += [(3000, "twice the same row")] * 2
    ids = [row[0] for row in rows]
    fingerprints = [fingerprint(row[1]) for row in rows]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        connected_component_ids(ids, find_near_duplicate_pairs(fingerprints)),
    )
    assert to_multiset(
        queries.simhash_dedup(spark, corpus(documents=rows))
    ) == to_multiset(expected)


def test_keeps_exactly_one_row_per_duplicate_group(documents):
    text = " ".join(prose(1, 900))
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (3, "same id"),
    ]
    docs = documents([*rows, (None, "no id"), (None, "No ID"), (8, None), (9, "")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, text + " more"), (3, "same id"), (None, "no id"), (8, None)]
    assert to_multiset(
        deduplicated_df.selectExpr("doc_id", "lower(text)")
    ) == to_multiset(expected)


def test_rejects_max_distance_above_supported_limit(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_fingerprint_links(spark.range(1).toDF("node"), 5)
