import random
from os.path import commonprefix

import pytest

from kneepoint.llm import queries
from kneepoint.llm.line_dedup import dedup_lines, find_repeated_line_runs
from kneepoint.llm.suffix_array import suffix_array
from tests.llm.corpus import to_multiset, prose, read_table_columns


def reference_line_dedup(
    rows: list[tuple], min_lines: int, min_chars: int
) -> list[tuple]:
    """Remove the longest previously seen run starting at each line if it meets either threshold."""
    seen_suffixes, results = {}, []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        line_numbers = [n for n, line in enumerate(lines) if line.strip()]
        non_blank, removed = [lines[n].strip() for n in line_numbers], set()
        for i, line in enumerate(non_blank):
            common_prefixes = (
                commonprefix([non_blank[i:], suffix])
                for suffix in seen_suffixes.get(line, [])
            )
            run = max(common_prefixes, key=len, default=[])
            if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                removed.update(line_numbers[i : i + len(run)])
            seen_suffixes.setdefault(line, []).append(non_blank[i:])
        retained_lines = [line for n, line in enumerate(lines) if n not in removed]
        results.append((doc_id, "\n".join(retained_lines), len(lines), len(removed)))
    return results


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(3)
    base = rng.choices(range(-3, 50), k=70)
    sequences = [
        base,
        base[:40] + [99] + base[41:],
        base[5:37],
        base,
        [7] * 33,
        [7] * 16 + [8],
    ]
    sequences += [
        [1, 2] * 20,
        [5],
        base[:8],
        base[:9],
        base[:16],
        rng.choices([0, 1], k=300),
    ]
    df = spark.createDataFrame(
        list(enumerate(sequences)), "sequence long, symbols array<long>"
    )
    suffixes = sorted(
        (seq[offset:], seq_id, offset)
        for seq_id, seq in enumerate(sequences)
        for offset in range(len(seq))
    )
    expected = [
        (
            seq_id,
            offset,
            rank,
            len(commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, seq_id, offset) in enumerate(suffixes)
    ]
    assert to_multiset(suffix_array(df)) == to_multiset(expected)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 12), (1, 99), (10, 999)])
def test_dedup_matches_brute_force_on_random_lines(documents, min_lines, min_chars):
    rng = random.Random(4)
    lines = ["a", "a", "a", " a\r", "b", "b", "", " ", "half long", "long enough alone"]
    texts = [
        rng.choices([*lines, f"only {n}"], k=rng.randint(1, 18)) for n in range(150)
    ]
    rows = list(
        enumerate(map("\n".join, [*texts, *texts[:9], *(t[1:] for t in texts[9:30])]))
    )
    actual = dedup_lines(documents(rows), min_lines, min_chars).drop("longest_run")
    assert to_multiset(actual) == to_multiset(
        reference_line_dedup(rows, min_lines, min_chars)
    )


def test_query_matches_brute_force_on_corpus(spark, lab):
    expected = reference_line_dedup(
        read_table_columns(lab, "documents", "doc_id", "text"), 1, 1
    )
    assert to_multiset(
        queries.line_dedup(spark, lab).drop("longest_run")
    ) == to_multiset(expected)


def test_keeps_short_boilerplate_line_only_in_first_document(spark, corpus):
    rows = [(n, f"opening {n}\nAll rights reserved.\nending {n}") for n in range(300)]
    expected = [
        (*rows[0], 0),
        *((n, f"opening {n}\nending {n}", 1) for n in range(1, 300)),
    ]
    actual = queries.line_dedup(spark, corpus(documents=rows))
    assert to_multiset(actual.select("doc_id", "text", "n_removed")) == to_multiset(
        expected
    )


def test_reports_long_duplicate_as_single_maximal_run(documents):
    lines = [f"line {n}" for n in range(100)]
    docs = documents(
        [(1, "\n".join([*lines, "a"])), (2, "\n".join(["a", "b", "b", *lines]))]
    )
    assert to_multiset(find_repeated_line_runs(docs).drop("_digest")) == to_multiset(
        [(2, 3, 102, 100)]
    )


def test_handles_edge_case_rows(documents):
    long_text = "\n".join(f"{n} {word}" for n, word in enumerate(prose(0, 20_000)))
    rows = [
        (1, None),
        (2, ""),
        (None, "a\nb\nc\nd\ne\nf"),
        (5, "x\na\nb\n\nc\nd\ny"),
        (6, long_text),
    ]
    rows += [(4, "a\nb\nc\nd\ne")] * 2
    expected = [
        (1, None, 0, 0, 0),
        (2, "", 1, 0, 0),
        (None, "f", 6, 5, 5),
        (5, "x\n\ny", 7, 4, 4),
    ]
    expected += [(6, long_text, 20_000, 0, 0), *[(4, "a\nb\nc\nd\ne", 5, 0, 0)] * 2]
    assert to_multiset(dedup_lines(documents(rows))) == to_multiset(expected)
