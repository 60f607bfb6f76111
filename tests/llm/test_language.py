"""Tests for language detection. The URLs and pages defined here are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluicebox.llm import jobs, language, pages
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    documents,
    make_test_df,
    generate_text,
    table,
)

RECORD_SCHEMA = "doc_id long, text string, declared string, host string"

# Equally frequent in both languages, and its letters appear nowhere else in either.
SHARED_WORD = "qq"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, f"{generate_text(i, 400, lang)[:1500]} {SHARED_WORD}" * 2, lang)
        for i in range(5)
        for lang in ("aa", "bb")
    ]
    return language.fit_trigram_model(
        documents(spark, [*rows, (1, "no label", None), (2, None, "aa")])
    )


def test_host_and_declared_language_only_decide_ambiguous_text(spark, model):
    background = [
        (0, generate_text(i, 30, "aa"), "aa", f"h{i}.example.aa") for i in range(150)
    ]
    background += [
        (0, generate_text(i, 30, "bb"), "bb", f"site{i}.bb") for i in range(60)
    ]
    background += [
        (0, generate_text(i, 30, "bb"), None, "expat.example.aa") for i in range(40)
    ]
    background += [
        (0, generate_text(i, 30, "bb"), None, f"h{i}.abroad.aa") for i in range(40)
    ]
    cases = [
        (SHARED_WORD, None, "new.example.aa", "aa"),
        (SHARED_WORD, None, "expat.example.aa", "bb"),
        (SHARED_WORD, None, "new.abroad.aa", "bb"),
        (SHARED_WORD, None, "unseen.bb", "bb"),
        (SHARED_WORD, "aa", None, "aa"),
        (SHARED_WORD, "bb", None, "bb"),
        (generate_text(1, 30, "aa"), "bb", "site1.bb", "aa"),
        ("это не похоже ни на один из знакомых языков", "aa", "h1.example.aa", "und"),
        ("12 345 ?", "aa", "h1.example.aa", "und"),
    ]
    records = make_test_df(
        spark,
        background + [(i, *case[:3]) for i, case in enumerate(cases, 1)],
        RECORD_SCHEMA,
    )
    actual = sorted(
        language.detect_languages(records, model, wanted=["aa"])
        .where("doc_id > 0")
        .collect()
    )
    assert [row.language for row in actual] == [case[3] for case in cases]
    assert [row.doc_id for row in actual if row.kept] == [1, 5, 7]


def test_host_prior_is_smoothed_at_every_domain_level(spark):
    # This model gives all languages the same likelihood, so the prior must be uniform at every level.
    uniform_model = language.TrigramModel(
        ["aa", "bb", "und"], np.zeros((3, 2**language.GRAM_BITS), np.float32)
    )
    records = make_test_df(
        spark,
        [(1, "x", None, "a.example.org"), (2, "x", "bb", "b.example.org")],
        RECORD_SCHEMA,
    )
    tied, declared = sorted(language.detect_languages(records, uniform_model).collect())
    assert (tied.language, tied.confidence, tied.kept) == (
        "aa",
        pytest.approx(1 / 3),
        False,
    )
    assert (declared.language, declared.confidence) == (
        "bb",
        pytest.approx(0.8 / (0.8 + 2 * 0.2 / 3)),
    )


def reference_posteriors(model, records, smoothing=10.0, declared_accuracy=0.8):
    """Yield each record's posterior, computed with plain loops. Assumes hostnames have three labels."""
    n_languages = len(model.languages)
    likelihoods = []
    for _, text, _, _ in records:
        slots, _ = language._hash_trigrams(pa.array([text]))
        log_probs = model.log_probabilities[:, slots].astype(float).sum(axis=1)
        log_probs[-1] = max(
            log_probs[-1], len(slots) * model.worst_fits()[log_probs.argmax()]
        )
        likelihoods.append(np.exp(log_probs / 3) / np.exp(log_probs / 3).sum())

    counts = defaultdict(lambda: np.zeros(n_languages))
    global_counts = sum(likelihoods)
    paths = [tuple(reversed(host.split("."))) if host else () for *_, host in records]
    for (_, _, declared, _), path, likelihood in zip(records, paths, likelihoods):
        counts[declared] += likelihood
        counts[path] += likelihood
    for depth in (3, 2):
        for prefix in {path[:depth] for path in paths if path}:
            counts[prefix[:-1]] += smoothing * np.log1p(counts[prefix] / smoothing)

    for (_, _, declared, _), path, likelihood in zip(records, paths, likelihoods):
        prior = global_counts - likelihood + 1 / n_languages
        for depth in range(1, len(path) + 1):
            prior = (
                np.maximum(counts[path[:depth]] - likelihood, 0)
                + smoothing * prior / prior.sum()
            )
        declared_prior = np.where(
            np.array(model.languages) == declared,
            declared_accuracy,
            (1 - declared_accuracy) / n_languages,
        )
        declared_likelihood = (
            (counts[declared] - likelihood + smoothing * declared_prior)
            / (global_counts - likelihood + smoothing)
            if declared
            else 1
        )
        yield likelihood * prior * declared_likelihood / (
            likelihood * prior * declared_likelihood
        ).sum()


def test_posteriors_match_reference(spark, model):
    rng = random.Random(4)
    hosts = [
        None,
        *(
            f"h{a}.d{b}.{suffix}"
            for a in range(3)
            for b in range(3)
            for suffix in ("xx", "yy")
        ),
    ]
    words = [SHARED_WORD, "ka", "ek", "e", "i", "o", "ge", "ni"]
    lang_codes = [None, "aa", "bb", "zz"]
    records = [
        (i, rng.choice(words), rng.choice(lang_codes), rng.choice(hosts))
        for i in range(300)
    ]
    actual = sorted(
        language.detect_languages(
            make_test_df(spark, records, RECORD_SCHEMA), model
        ).collect()
    )
    expected = list(reference_posteriors(model, records))
    assert [row.language for row in actual] == [
        model.languages[posterior.argmax()] for posterior in expected
    ]
    assert [row.confidence for row in actual] == pytest.approx(
        [posterior.max() for posterior in expected]
    )
    assert any(row.language != row.text_language for row in actual)


def test_rejects_unlabeled_language_and_classifies_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn(
        "truth", F.col("lang")
    )
    partly_labeled_df = docs.withColumn(
        "lang", F.expr("if(lang != 'de' AND doc_id % 2 = 0, lang, NULL)")
    )
    confusion_matrix = count_rows(
        language.filter_by_language(partly_labeled_df).where("doc_id % 2 = 1"),
        "truth",
        "lang",
    )
    for (true_lang,), n in count_rows(docs.where("doc_id % 2 = 1"), "truth").items():
        assert (
            sum(
                count
                for (label, predicted), count in confusion_matrix.items()
                if label == true_lang != predicted
            )
            <= 0.03 * n
        )
        assert true_lang == "de" or confusion_matrix[true_lang, true_lang] >= 0.97 * n


def test_keeps_all_documents_when_none_are_labeled(spark, caplog):
    docs = documents(spark, [(1, generate_text(1), None, "web"), (2, None, None, None)])
    assert (
        count_rows(language.filter_by_language(docs)) == count_rows(docs)
        and "no language is known" in caplog.text
    )


def test_preserves_text_in_unclosed_and_custom_elements(spark, model):
    expected_text_by_html = {
        "<nav-bar>menu</nav-bar><p>own</p><script-x>text": "menu own text",
        "<div><nav>menu</div><p>own</p><NAV a=1>more</nav ><footer>end": "menu own end",
        "<footer/>own<navigation>text</navigation>": "own text",
        "<nav>ka " * 50_000
        + generate_text(3, 100_000): "ka " * 50_000
        + generate_text(3, 100_000),
    }
    rows = 2 * [
        (page_id, None, html) for page_id, html in enumerate(expected_text_by_html)
    ]
    records = language.pages_to_records(
        make_test_df(spark, rows, "page_id long, url string, html string")
    )
    assert [row.text.split() for row in records.collect()] == 2 * [
        text.split() for text in expected_text_by_html.values()
    ]
    assert count_rows(
        language.detect_languages(records, model).where("doc_id = 3"), "language"
    ) == {("aa",): 2}


def test_edge_case_documents_are_dropped_or_labeled(spark, model):
    docs = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS[:3],
            *EDGE_CASE_DOCUMENTS[5:],
            (1, generate_text(1, 80, "bb"), "aa", "web"),
        ],
    )
    filtered_df = language.filter_by_language(docs, model)
    expected = Counter(
        [(1, "bb"), (1006, "aa"), *[(1008, "aa")] * 3, *[(None, "aa")] * 2]
    )
    assert (
        filtered_df.columns == docs.columns
        and count_rows(filtered_df, "doc_id", "lang") == expected
    )


def test_extracts_text_declared_language_and_host_from_pages(spark):
    html = "<HTML xml:LANG='de-AT'><script>x='</p>'</script><!-- <b>no</b> --><nav>menu</nav><p>Hallo&nbsp;Welt<style>"
    meta = '<meta content="fr" http-equiv="Content-Language">oui'
    rows = [
        (1, "HTTPS://me@WWW.Example.co.uk.:8080/a.de", html),
        (2, "//10.0.0.1", meta),
        (3, "no address", None),
    ]
    records = language.pages_to_records(
        make_test_df(spark, rows, "page_id long, url string, html string")
    )
    host = F.col("host")
    actual = sorted(
        records.select(
            "*", pages.extract_domain(host), pages.extract_tld(host)
        ).collect()
    )
    assert [(row.text or "").split() for row in actual] == [
        ["Hallo", "Welt"],
        ["oui"],
        [],
    ]
    assert actual[0][2:] == ("de", "www.example.co.uk", "example.co.uk", "uk")
    assert (actual[1][2], actual[1][5], actual[2][2:]) == ("fr", "", (None,) * 4)


def test_job_classifies_pages_not_seen_in_training(spark, dirty_dir):
    results = jobs.languages(spark, dirty_dir).toPandas()
    web_pages = results.merge(table(dirty_dir, "pages").dropna(), on="page_id")
    assert (
        web_pages.text_language == web_pages.url.str.split("/").str[3]
    ).mean() > 0.97 and web_pages.kept.mean() > 0.97
    docs = results.merge(table(dirty_dir, "documents").dropna(), on="doc_id")
    assert (docs.language == docs.lang).mean() > 0.99
    assert len(results) == len(table(dirty_dir, "pages")) + len(
        table(dirty_dir, "documents")
    )


def test_empty_input_returns_empty_output(spark):
    empty_model = language.fit_trigram_model(documents(spark, []))
    assert (
        empty_model.languages == ["und"]
        and language.detect_languages(
            make_test_df(spark, [], RECORD_SCHEMA), empty_model
        ).isEmpty()
    )
