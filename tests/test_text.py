import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagtide.functions.text import analyze, strip_html
from tagtide.operators.terms import TermRules, select_corpus, compute_term_weights
from tagtide.plans.similarity import cosine_distances
from tagtide.plans.text import (
    analyze_text,
    learn_synonyms,
    term_counts,
    title_vocabulary,
)
from tagtide.plans.topics import cluster_bodies
from tagtide.sources.text_settings import save_text_settings
from tests.compare import collect_labels, rows
from tests.tables import question_text_rows, write_tables

PLAIN_TEXT_CASES = {
    "<p>left</p><p>right</p>": "leftright",
    '<Script>var t="</p>";</SCRIPT\n>hello<!-- a > b -->': "hello",
    "1 < 2 &amp;lt; &lt;b&gt;&nbsp;&copy;": "1 < 2 &lt; <b>\N{NO-BREAK SPACE}&copy;",
    "<style-guide>kept</style-guide><style>x</style>": "kept",
    None: None,
}
TOKENIZATION_CASES = {
    "<p>Installing <b>Add-Ins</b> fails</p>": ["install", "addin", "fails"],
    "Error 0x800A03EC in 2019": ["error", "0x800a03ec"],
    "Office.js or js?": ["javascript"],
    "Outlook.MailItem width=100": ["mailitem"],
    "&quot;sync&quot; &amp; sync": ["sync", "sync"],
    "read/write then--else": ["read/write", "then", "else"],
    "": [],
    None: [],
}


def documents(spark, texts):
    return spark.createDataFrame(
        pa.table({"id": range(len(texts)), "text": list(texts)})
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [(strip_html, PLAIN_TEXT_CASES), (analyze, TOKENIZATION_CASES)],
)
def test_text_functions_return_expected_output(spark, function, cases):
    results_df = documents(spark, cases).select(
        "text", function(F.col("text")).alias("result")
    )
    assert dict(results_df.collect()) == cases


def test_analyze_text_accepts_custom_tokenizer_synonyms_and_stop_words(spark, tmp_path):
    @F.pandas_udf("array<string>")
    def split_on_semicolons(text: pd.Series) -> pd.Series:
        return text.str.split(";")

    input_dir = write_tables(
        tmp_path,
        question_texts=question_text_rows(["<b>two words</b>;colour;drop;colour"]),
    )
    options = {
        "tokenizer": split_on_semicolons,
        "synonyms": {"colour": "color"},
        "stop_words": ["drop"],
    }
    tokens = rows(analyze_text(spark, input_dir, **options), "title_tokens")
    assert tokens == [(["two words", "color", "color"],)]


def test_term_weights_match_hand_computed_values(spark):
    # 'alpha' is at the minimum document frequency (2) and 'beta' is at the maximum (3).
    texts = [
        "alpha alpha beta word",
        "alpha word",
        "beta word",
        "beta word",
        "rare",
        "",
    ]
    rules = TermRules(spark.createDataFrame([], "word string"), min_df=2)
    weights_df = compute_term_weights(
        select_corpus(documents(spark, texts), "id", "text"), rules
    )
    assert rows(weights_df, "doc_id", "term", "weight") == [
        (0, "alpha", pytest.approx(0.921279, abs=1e-6)),
        (0, "beta", pytest.approx(0.388903, abs=1e-6)),
        (1, "alpha", 1.0),
        (2, "beta", 1.0),
        (3, "beta", 1.0),
    ]


def test_downstream_jobs_use_learned_synonyms_and_settings(spark, tmp_path, out):
    titles = [
        "Add-Ins addin",
        "addins noise",
        "item.loading loads",
        "loading load",
        "news",
        None,
    ]
    input_dir = write_tables(tmp_path / "in", question_texts=question_text_rows(titles))
    assert rows(
        learn_synonyms(spark, input_dir, out, min_df=2, extra_stop_words=["noise"])
    ) == [
        ("add-ins", "addin", 1, 2, True),
        ("addin", "addin", 1, 2, True),
        ("addins", "addin", 1, 2, True),
        ("item.loading", "load", 1, 2, True),
        ("load", "load", 1, 2, True),
        ("loading", "load", 1, 2, True),
        ("loads", "load", 1, 2, True),
        ("news", "news", 1, 1, False),
    ]
    expected_counts = [
        (1, "addin", 2),
        (2, "addin", 1),
        (3, "load", 2),
        (4, "load", 2),
        (5, "news", 1),
    ]
    assert rows(term_counts(spark, input_dir, settings_dir=out)) == expected_counts
    pairs_df = cosine_distances(spark, input_dir, settings_dir=out)
    assert rows(pairs_df, "question_a", "question_b") == [(1, 2), (3, 4)]
    assert collect_labels(cluster_bodies(spark, input_dir, settings_dir=out)) == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]


def test_title_vocabulary_uses_manually_saved_settings(spark, tmp_path, out):
    synonyms = {"grey": "gray"}
    save_text_settings(
        spark, out, min_df=1, max_df=1, extra_stop_words=[], synonyms=synonyms
    )
    input_dir = write_tables(
        tmp_path / "in", question_texts=question_text_rows(["grey yyyy", "gray"])
    )
    vocabulary_df = title_vocabulary(spark, input_dir, settings_dir=out)
    assert rows(vocabulary_df, "term", "df") == [("gray", 2), ("yyyy", 1)]
