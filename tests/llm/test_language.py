import numpy as np
import pytest
from pyspark.sql.functions import lit

from sightlake.llm import queries
from sightlake.llm.language import identify_language, train_language_model
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, prose

# Synthetic languages, created by substituting characters in the generated test text.
TO_CYRILLIC = str.maketrans("aeiouklmnprstvz", "аеиоуклмнпрствз")
TO_CONSONANTS = str.maketrans("aeiouklmnprstvz", "yywwqbcdfghjxbc")


@pytest.fixture(scope="module")
def model(spark):
    rows = []
    for i in range(150):
        text = prose(i, 10 + i)
        rows += [("two-scripts", text), ("two-scripts", text.translate(TO_CYRILLIC))]
        rows += [("harsh", text.translate(TO_CONSONANTS))]
    mislabeled_rows = [("harsh", prose(500 + i, 80)) for i in range(20)]
    invalid_rows = [(None, "no label"), ("digits", "123"), ("nothing", None)]
    rows += [*rows[:1] * 200, *mislabeled_rows, *invalid_rows]
    docs_df = spark.createDataFrame(rows, "lang string, text string")
    return train_language_model(docs_df, sample_per_language=120)


def test_predicts_language_of_held_out_documents(spark, corpus_dir, table):
    languages = dict(table("documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, corpus_dir).collect()
    assert len(predictions) == len(languages) and all(
        0 <= row.score <= 1 for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) >= 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.1


def test_learns_centroid_per_script_and_rejects_unknown_language(spark, model):
    text = prose(900, 70)
    greek_text = "Αυτό το κείμενο δεν μοιάζει με καμία γνωστή γλώσσα. " * 8
    docs_df = make_documents_df(
        spark,
        list(
            enumerate(
                [
                    text,
                    text.translate(TO_CYRILLIC),
                    text.translate(TO_CONSONANTS),
                    greek_text,
                ]
            )
        ),
    )
    predictions = sorted(identify_language(docs_df, model).collect())
    assert [row.language for row in predictions] == [
        "two-scripts",
        "two-scripts",
        "harsh",
        "und",
    ]
    assert (
        predictions[3].nearest_language
        in set(model.languages)
        == {"two-scripts", "harsh"}
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, model):
    predictions = identify_language(
        odd_docs.withColumn("language", lit(1)), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    undetermined = {
        row.doc_id: row.similarity
        for row in predictions
        if row.nearest_language == "und"
    }
    assert undetermined == dict.fromkeys([1, 2, 3, 2**63 - 1], 0.0)
    assert identify_language(no_docs, model).collect() == []


def test_model_without_training_data_predicts_undetermined(odd_docs, no_docs):
    empty_model = train_language_model(no_docs.withColumn("lang", lit(None)))
    assert {
        row.language for row in identify_language(odd_docs, empty_model).collect()
    } == {"und"}
