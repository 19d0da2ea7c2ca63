"""Text models: lexicon score against SQL, rules on hand-made texts, language accuracy,
and the laws every enriched row obeys."""

from __future__ import annotations

import math
import shutil

import pytest
from pyspark.sql import functions as F

from feedlens.operators import enrich, language, sentiment
from feedlens.plans import models

from conftest import assert_same_rows, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (models.lexicon_sentiment_score, models.LEXICON_SENTIMENT_SCORE_SQL),
    (models.english_only_sentiment, models.ENGLISH_ONLY_SENTIMENT_SQL),
], ids=["lexicon_sentiment_score", "english_only_sentiment"])
def test_sentiment_job_matches_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, sf_dir(folder)), sql, sf_dir(folder))


def _lexicon(spark):
    return spark.read.parquet(sf_dir("sf0.01") + "/sentiment_lexicon.parquet")


def _score(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = sentiment.lexicon_scores(df, _lexicon(spark), ["id"]).orderBy("id").collect()
    return [r["score"] for r in rows]


def _expected(s):
    return round(s / math.sqrt(s * s + 15), 4)


def test_lexicon_rules(spark):
    got = _score(spark, [None, "", "\t\n", "good", "very good", "not good",
                         "not very good", "GOOD", "not a so good", "good :)", "great-ish"])
    assert got[:3] == [0.0, 0.0, 0.0]
    assert got[3] == _expected(2.7)
    assert got[4] == _expected(2.7 + 0.32)
    assert got[5] == _expected(-0.74 * 2.7)
    assert got[6] == _expected(-0.74 * (2.7 + 0.32))
    assert got[7] == got[3]
    assert got[8] == _expected(-0.74 * (2.7 + 0.339))
    assert got[9] == got[3]
    assert got[10] == 0.0


def test_scores_stay_in_range_and_rounded(spark):
    scored = models.lexicon_sentiment_score(spark, sf_dir("odd"))
    bad = scored.where((F.col("score") < -1) | (F.col("score") > 1)
                       | (F.round("score", 4) != F.col("score"))).count()
    assert bad == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_language_accuracy_on_held_out_samples(spark, folder):
    rows = models.language_id_accuracy(spark, sf_dir(folder)).collect()
    samples = sum(r["samples"] for r in rows)
    correct = sum(r["correct"] for r in rows)
    assert samples > 0 and correct / samples >= 0.95


def test_language_unknown_only_without_letters(spark):
    samples = spark.read.parquet(sf_dir("sf0.01") + "/lang_samples.parquet")
    model = language.fit(samples)
    texts = [None, "", "   ", "12345", "https://x.example/1", "  The Grid Operator  ",
             "the grid operator", "réseau énergie"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = [r["detected_lang"] for r in
           language.identify(df, model).orderBy("id").collect()]
    assert got[:4] == ["unknown"] * 4
    assert got[5] == got[6] == "en"
    codes = {r["lang"] for r in samples.select("lang").distinct().collect()}
    assert set(got[4:]) <= codes | {"unknown"}


def test_enrichment_laws_and_determinism(spark):
    parsed = models.events.parsed_messages(
        spark.read.parquet(sf_dir("odd") + "/article_messages.parquet"))
    model = models.fitted_model(spark, sf_dir("odd"))
    lexicon = spark.read.parquet(sf_dir("odd") + "/sentiment_lexicon.parquet")
    first = enrich.enrich(parsed, model, lexicon)
    second = enrich.enrich(parsed.repartition(7), model, lexicon)
    assert first.count() == parsed.count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    violations = first.where(
        (F.col("detected_lang") != "en") & F.col("sentiment_score").isNotNull()
        | (F.col("sentiment_score").isNull() & (F.col("sentiment") != "neutral"))
        | ((F.col("sentiment_score") >= 0.05) & (F.col("sentiment") != "positive"))
        | ((F.col("sentiment_score") <= -0.05) & (F.col("sentiment") != "negative"))
        | ((F.col("detected_lang") == "en") & F.col("sentiment_score").isNull()))
    assert violations.count() == 0


def test_confusion_agrees_with_accuracy(spark):
    conf = models.language_confusion(spark, sf_dir("sf0.01"))
    acc = {r["lang"]: (r["samples"], r["correct"]) for r in
           models.language_id_accuracy(spark, sf_dir("sf0.01")).collect()}
    per_lang = {}
    for r in conf.collect():
        total, right = per_lang.get(r["lang"], (0, 0))
        per_lang[r["lang"]] = (total + r["samples"],
                               right + (r["samples"] if r["predicted"] == r["lang"] else 0))
    assert per_lang == acc


def test_language_id_sees_messages_added_between_runs(spark, tmp_path):
    source, tables = sf_dir("sf0.001"), str(tmp_path)
    spark.read.parquet(f"{source}/lang_samples.parquet").write.parquet(f"{tables}/lang_samples.parquet")
    log = spark.read.parquet(f"{source}/article_messages.parquet")
    log.where("partition = 0").write.parquet(f"{tables}/article_messages.parquet")
    before = models.language_id(spark, tables).count()
    # Another program adds files: this session is not told about them.
    log.where("partition > 0").write.parquet(f"{tables}/more")
    for file in (tmp_path / "more").glob("part-*.parquet"):
        shutil.copy(file, tmp_path / "article_messages.parquet")
    assert before < models.language_id(spark, tables).count() == log.count()
