"""Language identification: a character n-gram Naive Bayes model, fitted and applied in Spark.

Each text is lower-cased, every run of non-letters becomes one space, and the 1-, 2- and
3-character grams of the result are counted in a hashed feature vector (Dunning 1994;
Cavnar and Trenkle 1994).  Spark's multinomial Naive Bayes with additive smoothing learns
one weight per language and feature.

Applying the model looks at one row at a time: no explode, no join and no shuffle, so a
message is tagged in the task that reads it, and new messages are seen as soon as the
table has them.  The whole text is scored, however long, and the answer does not depend
on partitioning.  Texts without a letter get ``unknown``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import has_letter

UNKNOWN = "unknown"
GRAM_SIZES = (1, 2, 3)
FEATURES = 1 << 16
#: Count added to every feature; small, because most hashed features stay unused.
SMOOTHING = 0.02


@dataclass
class LanguageModel:
    """Fitted model: the classifier, and the language code of each of its classes."""
    bayes: NaiveBayesModel
    languages: list[str]

    def save(self, path: str) -> None:
        """Write the classifier and its codes under ``path``."""
        self.bayes.write().overwrite().save(f"{path}/bayes")
        SparkSession.active().createDataFrame(list(enumerate(self.languages)), "idx int, lang string"
                              ).coalesce(1).write.mode("overwrite").parquet(f"{path}/languages")

    @classmethod
    def load(cls, spark, path: str) -> "LanguageModel":
        rows = spark.read.parquet(f"{path}/languages").orderBy("idx").collect()
        return cls(NaiveBayesModel.load(f"{path}/bayes"), [r["lang"] for r in rows])


def normalised_text(text: Column) -> Column:
    """Lower-case, non-letter runs to one space, trimmed, padded with one space each side."""
    letters = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))
    return F.concat(F.lit(" "), letters, F.lit(" "))


def _grams_of_size(t: Column, n: int) -> Column:
    # A zero-width lookahead captures the n characters at every position in one linear
    # regex pass; per-position substring calls would rescan the UTF-8 text each time.
    return F.regexp_extract_all(t, F.lit(f"(?=(.{{{n}}}))"), 1)


def grams(normalised: Column, sizes: Sequence[int] = GRAM_SIZES) -> Column:
    """Array of all character n-grams, for each size in ``sizes``, of an already
    normalised text column (see :func:`normalised_text`).  The single-space unigram is
    dropped: it only marks word boundaries, which the longer grams already carry.
    """
    parts = [_grams_of_size(normalised, n) for n in sizes]
    return F.filter(F.concat(*parts), lambda g: g != F.lit(" "))


def _hashed(df: DataFrame) -> DataFrame:
    """Add ``_features``, the hashed counts of the array ``_grams``."""
    return HashingTF(numFeatures=FEATURES, inputCol="_grams", outputCol="_features").transform(df)


def _with_features(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``_features``, the hashed gram counts of ``text_col``.

    The normalised text is materialised in its own projection first, so the gram
    regexes read a column instead of repeating the normalisation.
    """
    staged = df.withColumn("_norm", F.coalesce(normalised_text(F.col(text_col)), F.lit(" ")))
    return _hashed(staged.withColumn("_grams", grams(F.col("_norm")))).drop("_norm", "_grams")


def fit(samples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the model on labelled texts.  Rows without a letter or a label are skipped."""
    usable = samples.where(F.col(lang_col).isNotNull() & has_letter(F.col(text_col)))
    languages = [r[0] for r in usable.select(lang_col).distinct().orderBy(lang_col).collect()]
    if not languages:
        raise ValueError("no labelled text to learn from")
    codes = F.array(*[F.lit(code) for code in languages])
    labelled = _with_features(usable, text_col).select(
        (F.array_position(codes, F.col(lang_col)) - 1).cast("double").alias("label"), "_features")
    return LanguageModel(NaiveBayes(featuresCol="_features", smoothing=SMOOTHING).fit(labelled), languages)


def identify(texts: DataFrame, model: LanguageModel, text_col: str = "text",
             out_col: str = "detected_lang") -> DataFrame:
    """Add ``out_col`` to every row of ``texts``; rows without a letter get 'unknown'."""
    codes = F.array(*[F.lit(code) for code in model.languages])
    bayes = model.bayes.copy({model.bayes.featuresCol: "_features", model.bayes.predictionCol: "_class",
                              model.bayes.rawPredictionCol: "", model.bayes.probabilityCol: ""})
    best = F.element_at(codes, F.col("_class").cast("int") + 1)
    return (bayes.transform(_with_features(texts, text_col))
            .withColumn(out_col, F.when(has_letter(F.col(text_col)), best).otherwise(F.lit(UNKNOWN)))
            .drop("_features", "_class"))


def gram_weights(samples: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``lang, gram, weight``: the log-likelihood of every gram of ``samples`` in each
    language of the model."""
    grams_seen = samples.where(has_letter(F.col(text_col))).select(
        F.explode(grams(normalised_text(F.col(text_col)))).alias("gram")).distinct()
    bayes = model.bayes.copy({model.bayes.featuresCol: "_features", model.bayes.rawPredictionCol: "_raw"})
    scored = bayes.transform(_hashed(grams_seen.withColumn("_grams", F.array("gram"))))
    prior = F.array(*[F.lit(float(x)) for x in model.bayes.pi.toArray()])
    codes = F.array(*[F.lit(code) for code in model.languages])
    return scored.select("gram", F.explode(F.arrays_zip(
        codes.alias("lang"), vector_to_array("_raw").alias("raw"), prior.alias("prior"))).alias("_w")).select(
        "_w.lang", "gram", (F.col("_w.raw") - F.col("_w.prior")).alias("weight"))


def held_out_predictions(samples: DataFrame) -> DataFrame:
    """Fit on even ``sample_id`` rows and predict the odd ones holding a letter:
    ``sample_id, lang, predicted``."""
    model = fit(samples.where(F.col("sample_id") % 2 == 0))
    test = samples.where((F.col("sample_id") % 2 == 1) & has_letter(F.col("text")))
    return identify(test, model, out_col="predicted").select("sample_id", "lang", "predicted")


def confusion(predictions: DataFrame) -> DataFrame:
    """``lang, predicted, samples``: how often each label was predicted as each code."""
    return predictions.groupBy("lang", "predicted").agg(F.count(F.lit(1)).alias("samples"))


def held_out_accuracy(samples: DataFrame) -> DataFrame:
    """Fit on even ``sample_id`` rows, test on odd ones holding a letter; per label:
    ``lang, samples, correct, accuracy``."""
    per_lang = held_out_predictions(samples).groupBy("lang").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("predicted") == F.col("lang")).alias("correct"))
    return per_lang.withColumn("accuracy", F.col("correct") / F.col("samples"))
