"""Odd texts and empty tables for operators on documents and pages."""

import pytest

from paymatch.llm.page_text import extract_text
from paymatch.llm.personal_data import find_personal_data, mask_personal_data
from paymatch.llm.records import read_records, write_records
from paymatch.llm.similar_sets import near_duplicates
from paymatch.llm.storage import discard, shared_folder, stored
from paymatch.llm.queries import tokenizer_file


@pytest.fixture()
def none(spark):
    return spark.createDataFrame([(1, "a", "<p>a</p>")], "doc_id long, text string, html string").limit(0)


def test_empty_tables_give_empty_results(none, spark):
    folder = shared_folder(spark, "test-records")
    assert read_records(write_records(none, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2), folder).count() == 0
    assert near_duplicates(none).count() == 0
    assert extract_text(none, column="found").count() == 0
    assert find_personal_data(none).count() == 0 == mask_personal_data(none).count()


def test_discarded_tables_are_gone_and_others_stay(spark):
    kept, spent = (stored(spark.range(5), "test-table") for _ in range(2))
    discard(spent)
    assert kept.count() == 5
    with pytest.raises(KeyError):
        discard(spent)
