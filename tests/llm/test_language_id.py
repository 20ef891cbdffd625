"""Language identification tests. The pages and URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from featureworks.llm import language_id
from featureworks.llm.language_id import (
    fit_text_model,
    identify_languages,
    identify_pages,
)
from featureworks.llm.queries import SCHEMAS, read_corpus_table
from featureworks.sources.storage import create_small_df
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def even_model(spark):
    """Fit a model that scores "taxi" as equally likely to be German or French."""
    rows = [("taxi und", "de-AT"), ("taxi les", "FR"), ("taxi", None), (None, "es")]
    return fit_text_model(create_small_df(spark, rows, "text string, lang string"))


def test_held_out_documents_are_identified_and_accepted(spark, supplied):
    docs_df = read_corpus_table(spark, supplied, "documents")
    model = fit_text_model(docs_df.filter("doc_id % 2 = 0"), rows_per_language=40)
    predictions_df = identify_languages(
        docs_df.filter("doc_id % 2 = 1"), model, F.col("text")
    )
    accuracy, acceptance_rate = predictions_df.selectExpr(
        "avg(int(language <=> lang))", "avg(int(accepted))"
    ).first()
    assert accuracy > 0.97 and acceptance_rate > 0.99


def test_each_language_signal_resolves_ambiguous_text(spark, even_model):
    context_pages = [("http://a.big.com", "und " * 9)] * 40 + [
        ("http://b.big.com", "les " * 9)
    ] * 20
    context_pages += [("http://a.other.com", "les " * 9)] * 20
    cases = [
        ("http://a.big.com/x", "taxi", "de"),
        ("https://user@B.BIG.com.:80/x", "taxi", "fr"),
        ("http://new.other.com", "taxi", "fr"),
        ("http://new.example.at", "taxi", "de"),
        ("http://new.example.fr", "taxi", "fr"),
        (None, "<html lang='fr-CA'>taxi", "fr"),
        ("no address", '<meta content="de" http-equiv="Content-Language">taxi', "de"),
        (
            "http://a.big.com",
            "<html lang=de><script>'und und</p>'</script>" + "les " * 9,
            "fr",
        ),
    ]
    rows = [(None, *page) for page in context_pages] + [
        (page_id, url, html) for page_id, (url, html, _) in enumerate(cases)
    ]
    predictions_df = identify_pages(
        create_small_df(spark, rows, SCHEMAS["pages"]), even_model
    ).filter("page_id IS NOT NULL")
    expected = (
        (page_id, language, True) for page_id, (_, _, language) in enumerate(cases)
    )
    assert_same_rows(predictions_df.select("page_id", "language", "accepted"), expected)


def test_rejects_unidentifiable_and_ambiguous_texts(spark, even_model):
    texts = [None, "", "12 !?", "漢字だけの文", "taxi"]
    docs_df = create_small_df(
        spark, ((text, 1, 2) for text in texts), "text string, language int, host int"
    )
    predictions_df = identify_languages(docs_df, even_model, F.col("text"))
    assert predictions_df.columns == [
        "text",
        "host",
        "language",
        "confidence",
        "text_language",
        "accepted",
    ]
    unidentified_rows = [(text, 2, None, None, None, False) for text in texts[:4]]
    assert_same_rows(
        predictions_df, [*unidentified_rows, ("taxi", 2, "de", 0.5, "de", False)]
    )


def test_unclosed_markup_takes_linear_time(spark):
    pages_df = create_small_df(
        spark, [("a" + "<html <meta " * 50_000 + "<!--" * 50_000,)], "html string"
    )
    text, declared_language = pages_df.select(
        language_id.extract_visible_text(pages_df.html),
        language_id.extract_markup_language(pages_df.html),
    ).first()
    assert (
        text.startswith("a<html") and "<!--" not in text and declared_language is None
    )
