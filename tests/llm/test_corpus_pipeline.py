import pytest

from corpus_pipeline import drop_exact_copies, drop_near_copies


@pytest.mark.parametrize("drop", [drop_exact_copies, drop_near_copies])
def test_one_row_of_each_group_stays(spark, drop):
    rows = [
        (1, "delivered twice"), (1, "delivered twice"), (2, "Case"), (2, "case"), (3, "an id of two texts"), (3, "copied"),
        (None, "copied"), (None, "no id at all"), (None, "no id at all"), (None, "another without id"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((row.text.lower(), row.doc_id) for row in drop(spark, docs, "").collect())
    assert kept == [
        ("an id of two texts", 3), ("another without id", None), ("case", 2), ("copied", 3), ("delivered twice", 1), ("no id at all", None),
    ]


def test_an_id_that_stays_in_one_group_only(spark):
    docs = spark.createDataFrame([(5, "first"), (5, "second"), (9, "first"), (1, "second")], "doc_id long, text string")
    assert {tuple(r) for r in drop_exact_copies(spark, docs, "").collect()} == {(9, "first"), (5, "second")}
    assert {tuple(r) for r in drop_near_copies(spark, docs, "").collect()} == {(5, "first"), (1, "second")}
