import pytest

from marketlens.llm.toxicity import score_toxicity, train_toxicity
from marketlens.llm.training import sample_labelled_examples
from tests.llm.prose import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    documents,
    inject_toxic_words,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def example(seed):
    """Generate a sample text, injecting toxic words when the seed is a multiple of five."""
    text = prose(seed, 20 + seed % 200, LANGUAGES[seed % 3])
    return text if seed % 5 else inject_toxic_words(text, seed)


def scores(spark, texts, model):
    scored = score_toxicity(documents(spark, texts), model)
    return [score for _, score in collect_rows(scored, "doc_id", "toxicity")]


@pytest.fixture(scope="module")
def model(spark):
    labels = create_df(
        spark, LABEL_SCHEMA, [(seed, int(seed % 5 == 0)) for seed in range(400)]
    )
    docs = with_conflicting_columns(
        documents(spark, map(example, range(400))), "label", "toxic", "features"
    )
    return train_toxicity(docs, labels)


def test_classifies_held_out_texts(spark, model):
    seeds = range(1000, 1200)
    actual = scores(spark, map(example, seeds), model)
    assert [score >= 0.5 for score in actual] == [seed % 5 == 0 for seed in seeds]


def test_detects_inflected_mixed_case_toxic_words_at_end_of_text(spark, model):
    clean_text = prose("long", 600)
    clean_score, toxic_score = scores(
        spark, [clean_text, f"{clean_text} ZWORKS Grubnixes plonkwitty zworking"], model
    )
    assert clean_score < 0.1 < 0.5 < toxic_score


def test_long_text_is_toxic_only_if_its_passages_are(spark, model):
    passages = [prose(("part", seed), 400) for seed in range(250)]
    toxic_passages = [
        inject_toxic_words(passage, seed) for seed, passage in enumerate(passages)
    ]
    clean_score, toxic_score = scores(
        spark, [" ".join(passages), " ".join(toxic_passages)], model
    )
    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize("place", [0, 9_990, 20_000])
def test_detects_toxic_passage_at_any_position_in_long_text(spark, model, place):
    words = prose("book", 20_000).split()
    passage = inject_toxic_words(inject_toxic_words(prose("passage", 60)), 1)
    texts = [" ".join(words), " ".join([*words[:place], passage, *words[place:]])]
    clean_score, toxic_score = scores(spark, texts, model)
    assert clean_score < 0.5 < toxic_score


def test_edge_case_texts_are_non_toxic_and_columns_are_preserved(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS + [{"doc_id": None}] * 2), "toxicity"
    )
    scored = score_toxicity(docs, model)
    assert scored.columns == docs.columns
    assert scored.filter("toxicity BETWEEN 0 AND 0.5").count() == docs.count()
    assert scores(spark, [], model) == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.01), ([(0, 0), (1, 0)], 0.25), ([(0, 1), (1, None)], 0.667)],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    constant_model = train_toxicity(
        documents(spark, [prose(1), None]), create_df(spark, LABEL_SCHEMA, labels)
    )
    assert scores(spark, [None, prose(1)], constant_model) == pytest.approx(
        [score] * 2, abs=0.001
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, map(prose, range(100))).select("doc_id", "text")
    labels = create_df(
        spark, LABEL_SCHEMA, [(key, key % 2) for key in range(-500, 100)]
    )
    sample = collect_rows(sample_labelled_examples(docs, labels, "toxic", 20))
    assert len(sample) == 20
    assert (
        collect_rows(sample_labelled_examples(docs.repartition(7), labels, "toxic", 20))
        == sample
    )
