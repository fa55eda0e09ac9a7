import hashlib

import pytest

import corpus_pipeline
from marketlens.workspace import materialize
from tests.llm.prose import (
    LANGUAGES,
    documents,
    inject_toxic_words,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows


@pytest.fixture
def corpus(spark, tmp_path, tokenizer_dir):
    def write_corpus(docs, labels):
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        create_df(spark, "doc_id long, toxic int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_expected_documents(spark, corpus, expected_ids):
    clean = [
        {
            "text": prose(key, 100, lang),
            "lang": lang,
            "source": ["a", "b", "c", None][key % 4],
        }
        for key, lang in enumerate(LANGUAGES * 60)
    ]
    clean += [{"text": prose("long", 30_000), "lang": None}]
    toxic = [
        {"doc_id": key, "text": inject_toxic_words(prose(key), key)}
        for key in range(200, 240)
    ]
    unknown_language = [
        {"doc_id": 300 + i, "text": text} for i, text in enumerate([None, "", "1 2 3"])
    ]
    duplicates = [clean[key] | {"doc_id": 400 + key} for key in range(5)]
    duplicates += [clean[9] | {"doc_id": 409, "text": clean[9]["text"] + " Ka."}]
    duplicates += [clean[7] | {"doc_id": 7}]
    docs = with_conflicting_columns(
        documents(spark, clean + toxic + unknown_language + duplicates),
        "toxicity",
        "copies",
    )
    folder = corpus(docs, [(key, int(key >= 200)) for key in range(100, 230)])

    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        outputs.append(docs)
    (
        non_toxic_ids,
        known_language_ids,
        deduplicated_ids,
        mixed_ids,
        tokenized_doc_ids,
    ) = ([key for (key,) in collect_rows(output, "doc_id")] for output in outputs)
    assert deduplicated_ids == list(range(len(clean)))
    assert known_language_ids == sorted(
        deduplicated_ids + [row["doc_id"] for row in duplicates]
    )
    assert non_toxic_ids == sorted([*known_language_ids, 300, 301, 302])
    assert {mixed_ids.count(key) for key in deduplicated_ids} >= {
        0,
        1,
        3,
    } and tokenized_doc_ids == mixed_ids
    assert all(
        output.columns == corpus_pipeline.DOCUMENT_COLUMNS for output in outputs[:-1]
    )
    for key, token_ids, digest in collect_rows(docs, "doc_id", "ids", "decoded_sha256"):
        assert token_ids == expected_ids(clean[key]["text"])
        assert digest == hashlib.sha256(clean[key]["text"].encode()).hexdigest()


def test_language_filter_is_skipped_without_language_labels(spark):
    docs = documents(spark, [{"text": prose(1), "lang": None}])
    assert corpus_pipeline.drop_unclear_language(spark, docs, "").count() == 1


def test_empty_corpus_returns_no_tokens(spark, corpus):
    tokens_df = corpus_pipeline.run_pipeline(spark, corpus(documents(spark, []), []))
    assert (tokens_df.columns, tokens_df.count()) == (
        ["doc_id", "ids", "n_tokens", "decoded_sha256"],
        0,
    )
