"""Suggest the pay type of a manual entry from its note and amount, using naive Bayes."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.columns import all_not_null
from paytally.models.linear import DECIMALS

# Feature hashing fixes the number of weights per pay type, regardless of vocabulary size.
_NUM_HASH_FEATURES = 2**14
# Type codes are entered manually, so cardinality is unbounded. Train on the most frequent only.
MAX_TYPES = 500
# Matches Unicode letters in any script, including combining marks.
_WORD_PATTERN = r"[\p{L}\p{M}]+"


def _with_features(entries: DataFrame) -> DataFrame:
    """Build hashed features from all words in the note and the amount's sign and magnitude."""
    # Uppercasing first also case-folds letters such as the German sharp s.
    note = F.lower(F.upper(F.coalesce("note", F.lit(""))))
    sign = F.signum("amount")
    terms = F.concat(
        F.regexp_extract_all(note, F.lit(_WORD_PATTERN), 0),
        F.array(
            F.concat_ws(":", F.lit("#sign"), sign),
            F.concat_ws(
                ":", F.lit("#size"), sign, F.floor(F.log2(F.abs("amount") + 1))
            ),
        ),
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(entries.select("id", "type_code", terms.alias("terms")))


def suggest_types(
    adjustments: DataFrame, train_before: date, max_types: int = MAX_TYPES
) -> DataFrame:
    """Train on labelled entries with a cutoff before ``train_before`` and classify the rest."""
    is_training = all_not_null("type_code", "cutoff_date") & (
        F.col("cutoff_date") < train_before
    )
    training_df = adjustments.filter(is_training)
    scoring_df = adjustments.filter(~is_training)
    type_counts = (
        training_df.groupBy("type_code").count().sort(F.desc("count"), "type_code")
    )
    top_types = [row.type_code for row in type_counts.take(max_types)]
    if not top_types:
        fallback_exprs = ("CAST(NULL AS string) AS suggested_type", "0D AS confidence")
        return scoring_df.selectExpr("id", "type_code", *fallback_exprs)

    indexer = StringIndexerModel.from_labels(
        top_types, "type_code", "label", handleInvalid="skip"
    )
    model = NaiveBayes(smoothing=0.01).fit(
        indexer.transform(_with_features(training_df))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="suggested_type", labels=top_types
    )
    confidence = F.round(F.array_max(vector_to_array("probability")), DECIMALS)
    return label_decoder.transform(model.transform(_with_features(scoring_df))).select(
        "id", "type_code", "suggested_type", confidence.alias("confidence")
    )
