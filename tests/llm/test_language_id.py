import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kneepoint.llm import queries
from kneepoint.llm.language_id import (
    filter_by_language,
    fit_language_profiles,
    encode_trigrams,
)
from tests.llm.corpus import to_multiset, prose, read_table_columns


def test_trigram_encoding_depends_on_character_order():
    codes = [
        ord(a) << 42 | ord(b) << 21 | ord(c) for a, b, c in ("abc", "cba", "bac", "abd")
    ]
    vectors = encode_trigrams(np.array(codes), 2048).astype(float)
    assert np.allclose(vectors @ vectors.T / 2048, np.eye(4), atol=0.08)
    assert (encode_trigrams(np.array(codes[-1:]), 2048) == vectors[-1]).all()


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, fleet):
    rows = read_table_columns(fleet, "documents", "doc_id", "text", "lang")
    true_labels = {
        doc_id: lang for doc_id, _, lang in rows if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    predictions = queries.language_id(spark, fleet).collect()
    held_out = [row for row in predictions if row.held_out]
    assert {row.doc_id for row in held_out} == set(true_labels)
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)

    relabelled = [
        (doc_id, text, "xx" if doc_id in true_labels else lang)
        for doc_id, text, lang in rows
    ]
    assert to_multiset(
        queries.language_id(spark, corpus(documents=relabelled[::-1]))
    ) == to_multiset(predictions)


def test_prediction_and_language_filter_handle_edge_cases(documents):
    latin, greek, unknown = (
        " ".join(prose(0, 60, alphabet)) for alphabet in ("abcdef", "αβγδεζ", "жзиклм")
    )
    training_df = documents(
        [(1, latin, "la"), (2, greek, "el"), (3, unknown, None), (4, None, "xx")]
    )
    profiles = fit_language_profiles(training_df)
    assert profiles.languages == ["el", "la"]
    known = {latin.upper(): "la", f"{greek}; " * 2000: "el", latin[:5]: "la"}
    non_alphabetic = dict.fromkeys([None, "", "12 + 3 = 15 😀"], "und")
    rows = [(None, text) for text in (*known, *known, *non_alphabetic)]
    actual = documents(rows).select("text", profiles.predict("text").lang)
    assert to_multiset(actual) == to_multiset(
        [*known.items(), *known.items(), *non_alphabetic.items()]
    )

    docs = documents(
        [*rows, *((5, text) for text in (unknown[:2], unknown[:60], unknown * 9))]
    )
    assert filter_by_language(docs, profiles, ["el"]).count() == 2
    filtered_df = filter_by_language(docs, profiles)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("text")) == to_multiset(zip([*known, *known]))
    with pytest.raises(ValueError, match="languages"):
        fit_language_profiles(training_df, max_languages=1)


def test_scores_match_cosine_similarity_and_ties_resolve_to_first_language(documents):
    def count_trigrams(text: str) -> Counter:
        padded = "\0" + re.sub("[^a-z]", "\0", text.lower()) + "\0"
        trigrams = zip(*(map(ord, padded[i:]) for i in range(3)))
        return Counter(a << 42 | b << 21 | c for a, b, c in trigrams if b)

    def to_unit_vector(counts: Counter) -> np.ndarray:
        weighted_vectors = (
            round(n**0.5) * encode_trigrams(np.array([t]), 256)[0]
            for t, n in counts.items()
        )
        vector_sum = sum(weighted_vectors, np.zeros(256))
        return vector_sum / np.linalg.norm(vector_sum)

    training_texts = {
        lang: [" ".join(prose(n, 40, lang)) for n in range(5)]
        for lang in ("abc", "bcd")
    }
    training_texts["twin"] = training_texts["bcd"]
    rows = [(0, text, lang) for lang, texts in training_texts.items() for text in texts]
    prototypes = {
        lang: to_unit_vector(
            Counter(trigram for text in texts for trigram in count_trigrams(text))
        )
        for lang, texts in training_texts.items()
    }
    docs = documents([(n, ", ".join(prose(n, n, "ABcd"))) for n in range(1, 20)])
    prediction_col = fit_language_profiles(documents(rows), dimensions=256).predict(
        "text"
    )
    for text, prediction in docs.select("text", prediction_col).collect():
        similarities = {
            lang: vector @ to_unit_vector(count_trigrams(text))
            for lang, vector in prototypes.items()
        }
        assert prediction.lang == max(similarities, key=similarities.get) != "twin"
        assert prediction.score == pytest.approx(max(0, *similarities.values()))


def test_language_is_undetermined_without_training_data(spark, corpus):
    actual = queries.language_id(spark, corpus(documents=[(None, "some text")]))
    assert to_multiset(actual) == to_multiset([(None, False, "und", 0.0)])
