"""Tests for toxicity scoring. All offensive text here is synthetic test data."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from brimline.llm import queries, toxicity
from brimline.llm.toxicity import ToxicityModel, Training
from brimline.llm.toxicity_features import Lexicon, dense_features
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir

LABEL_SCHEMA = "doc_id long, toxic int"


def text_of(doc_id):
    """Generate text, adding synthetic slurs (in no built-in word list) to every fifth document."""
    slurs = [f"grob{suffix}" for suffix in random.Random(doc_id).choices("aeiouy", k=2)]
    return " ".join([generate_text(doc_id, 30), *(slurs if doc_id % 5 == 0 else [])])


@pytest.fixture(scope="module")
def model(spark):
    valid_labels = [(n, int(n % 5 == 0)) for n in range(100, 500)]
    edge_case_labels = [*valid_labels[:9], (1, 0), (2, None), (4, 7), (None, 1)]
    labels_df = spark.createDataFrame([*valid_labels, *edge_case_labels], LABEL_SCHEMA)
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *[(n, text_of(n)) for n in range(100, 500)]]
    )
    return ToxicityModel.fit(
        docs_df, with_conflicting_columns(labels_df), Training(trees=3)
    )


def test_features_detect_obfuscated_insults_and_second_person_targeting():
    texts = pa.array(["YOU are an 1d1ot!!", "you", "stuuupid m.o.r.o.n grobo", ""])
    lexicon = Lexicon(["grob "], np.array([[0.0, 0.8]]))
    features = dense_features(texts, np.array([1, 1, 1, 1]), lexicon)
    assert features["insult_count"].tolist() == [1, 0, 2, 0]
    assert features["strong_stem_density"] == pytest.approx([0, 0, 1 / 3, 0])
    assert features["second_person_closeness"] == pytest.approx([1 / 3, 0, 0, 0])
    assert features["capitals_rate"].tolist() == [0.25, 0, 0, 0]
    assert features["exclamation_rate"].tolist() == [0.5, 0, 0, 0]
    assert features["masked_rate"] == pytest.approx([0.25, 0, 1 / 3, 0])
    assert not dense_features(texts, np.zeros(4, int), lexicon)["stem_peak"].any()


def test_learned_lexicon_generalizes_to_unseen_texts(spark, model):
    docs_df = documents(spark, [(n, text_of(n)) for n in range(1000, 1200)])
    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.columns == docs_df.columns
    assert {row["doc_id"] for row in non_toxic_df.collect()} == {
        n for n in range(1000, 1200) if n % 5
    }


def test_scores_edge_case_rows(spark, model):
    scored_rows = model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        n for n, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert len({row["score"] for row in scored_rows if row["doc_id"] in (1, 2)}) == 1
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(4, 1)], 1.0)])
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, EDGE_CASE_ROWS[:5])
    model = ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert {row["score"] for row in model.score(docs_df).collect()} == {score}


def test_single_class_labels_never_drop_all_documents(spark):
    docs_df = documents(spark, [(n, text_of(n)) for n in range(20)])

    def count_retained(toxic):
        labels_df = spark.createDataFrame([(n, toxic) for n in range(10)], LABEL_SCHEMA)
        return ToxicityModel.fit(docs_df, labels_df).drop_toxic(docs_df).count()

    assert count_retained(toxic=0) == 20
    with pytest.raises(ValueError, match="All labelled documents are toxic"):
        count_retained(toxic=1)


def expand_word_terms(word):
    return [
        word,
        *(f"{word[:length]} " for length in range(3, 8) if len(word) >= length),
    ]


def test_lexicon_terms_and_weights_match_reference(spark):
    synthetic_words = ["".join(letters) for letters in permutations("bcdfghklmn", 5)][
        :21_000
    ]
    rows = [(n, text_of(n), int(n % 5 == 0)) for n in range(200)]
    rows += [
        (200, " ".join(synthetic_words * 2), 1),
        (201, " ".join(synthetic_words * 3 + ["grobo"] * 50), 1),
    ]
    weighted_counts = defaultdict(lambda: [0, 0])
    for _, text, label in rows:
        for term, frequency in Counter(
            t for word in text.split() for t in expand_word_terms(word)
        ).items():
            weighted_counts[term][label] += 1 + math.log2(frequency)
    lower_bounds = {
        term: (toxic + 4.5 - 3 * math.sqrt(toxic * clean / (toxic + clean) + 2.25))
        / (toxic + clean + 9)
        for term, (clean, toxic) in weighted_counts.items()
    }
    examples_df = spark.createDataFrame(rows, "n int, text string, label int")
    lexicon = toxicity._fit_lexicon(examples_df.withColumn("fold", col("n") % 5))
    learned_weights = dict(zip(lexicon.terms, lexicon.weights[:, -1]))
    assert (
        learned_weights.keys()
        >= {term for term, bound in lower_bounds.items() if bound >= 0.301}
        >= {*synthetic_words}
    )
    assert (
        max(
            abs(weight - lower_bounds[term]) for term, weight in learned_weights.items()
        )
        < 1e-3
    )


def test_features_match_per_word_reference():
    weights = {"grob ": 0.8, "grobo": 0.55, "zank": 0.35}
    vocabulary = "you YOU, idiot! grobo grobi zank zanky the Hi ok?? A".split()
    texts = [random.Random(n).choices(vocabulary, k=1 + n % 15) for n in range(200)]
    lexicon = Lexicon(
        list(weights), np.array([[weight] for weight in weights.values()])
    )
    features = dense_features(
        pa.array(map(" ".join, texts)), np.zeros(200, int), lexicon
    )
    for text_index, tokens in enumerate(texts):
        stripped = [token.strip(",!?") for token in tokens]
        words = [word.lower() for word in stripped]
        stem_weights = [
            max(weights.get(term, 0) for term in expand_word_terms(word))
            for word in words
        ]
        pronoun_distances = [
            min(
                (abs(i - j) for j, w in enumerate(words) if w == "you"),
                default=math.inf,
            )
            for i, word in enumerate(words)
            if word == "idiot" or stem_weights[i] >= 0.5
        ]
        expected = {
            "insult_density": words.count("idiot") / len(words),
            "weak_word_count": sum(word in weights for word in words),
            "strong_stem_density": sum(weight >= 0.75 for weight in stem_weights)
            / len(words),
            "stem_peak": max(stem_weights),
            "second_person_closeness": 1 / min(pronoun_distances, default=math.inf),
            "aimed_count": sum(distance <= 5 for distance in pronoun_distances),
            "capitals_rate": sum(word.isupper() and len(word) > 1 for word in stripped)
            / len(words),
            "punctuation_rate": (len("".join(tokens)) - len("".join(stripped)))
            / len(words),
        }
        assert {name: features[name][text_index] for name in expected} == pytest.approx(
            expected
        )


def test_query_is_accurate_on_held_out_rows_with_flipped_labels(spark, tmp_path):
    folder = data_dir("sf0.1")
    labels_df = queries.read_table(spark, folder, "labels")
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")

    scored_df = (
        queries.score_toxicity(spark, str(tmp_path))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    score, predicted, toxic = np.array(
        scored_df.select("score", "predicted", "toxic").collect()
    ).T
    assert predicted[toxic == 1].mean() > 0.9
    assert predicted[toxic == 0].mean() < 0.01
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.02)
