"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

Apart from a short built-in list of insults, the lexicon is learned from the labels, so the model
adapts to the language of the corpus. To avoid target leakage, the training documents are split
into folds and featurized out of fold, using the lexicon learned from the other folds. One fold is
also held out from tree training and used for calibration.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from brimline.functions.numbers import total
from brimline.llm.arrays import to_list_array, flatten, count_values
from brimline.llm.runtime import (
    Columns,
    select_id_and_text,
    map_partitions,
    prepare_workers,
    slice_batches,
    checkpoint_to_storage,
    text_or_empty,
)
from brimline.llm.toxicity_features import (
    STEM_LENGTHS,
    TIER_THRESHOLDS,
    Lexicon,
    Tokens,
    dense_features,
)

log = logging.getLogger(__name__)

REJECT_THRESHOLD = 0.5

_NUM_FOLDS = 5
_CALIBRATION_FOLD = 0
# Lexicon views 0 to 4 each exclude the corresponding fold; this view includes all folds.
_ALL_FOLDS_VIEW = _NUM_FOLDS
_LABEL_FOLD_COLUMNS = [
    f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
]
_TRAINING_ROWS_PER_TASK = 50_000
# Term counts are summed as fixed-point integers, so the result is independent of summation order.
_EVIDENCE_SCALE = 1024
_WILSON_Z_SCORE = 3
_CALIBRATION_PRIOR_ROWS = 21


@dataclass(frozen=True)
class Training:
    """Training parameters. At most ``sample_rows`` labelled documents are sampled by id hash.
    This also bounds the size of the lexicon, which keeps every term with enough support in the sample.
    """

    sample_rows: int = 50_000
    trees: int = 20
    depth: int = 4
    step: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. Unless trained on both classes, it has no trees and predicts ``base_rate``."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, training: Training = Training()
    ) -> ToxicityModel:
        """Fit on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Other labels are ignored. Texts are deduplicated and count as toxic if any duplicate is.
        """
        examples_df = _sample_training_examples(documents, labels, training.sample_rows)
        fold_label_counts = {
            (f, t): n
            for f, t, n in examples_df.groupBy("fold", "label").count().collect()
        }
        num_examples = sum(fold_label_counts.values())
        base_rate = sum(
            n for (_, toxic), n in fold_label_counts.items() if toxic
        ) / max(num_examples, 1)
        lexicon = _fit_lexicon(examples_df)
        if (
            len(
                {
                    toxic
                    for fold, toxic in fold_label_counts
                    if fold != _CALIBRATION_FOLD
                }
            )
            < 2
        ):
            return cls(lexicon, None, None, base_rate)

        features = _feature_vector(col("text"), col("fold"), lexicon).alias("features")
        features_df = checkpoint_to_storage(
            examples_df.select("text_hash", "fold", "label", features), "features"
        )
        # Partitioning depends only on the data, so the trees are independent of cluster size.
        features_df = features_df.orderBy("text_hash").limit(num_examples)
        features_df = features_df.repartition(
            -(-num_examples // _TRAINING_ROWS_PER_TASK)
        )
        gbt_model = GBTClassifier(
            maxIter=training.trees,
            maxDepth=training.depth,
            stepSize=training.step,
            minInstancesPerNode=3,
            maxBins=128,
            seed=0,
        ).fit(features_df.where(col("fold") != _CALIBRATION_FOLD))
        holdout_df = _with_raw_score(
            features_df.where(col("fold") == _CALIBRATION_FOLD), gbt_model
        )
        # Regularize with a few rows whose label equals the raw score, to avoid overfitting a small fold.
        prior_score = col("id") / (_CALIBRATION_PRIOR_ROWS - 1)
        prior_df = features_df.sparkSession.range(
            0, _CALIBRATION_PRIOR_ROWS, 1, 1
        ).select(prior_score, prior_score)
        isotonic = IsotonicRegression(featuresCol="raw", predictionCol="score")
        calibration = isotonic.fit(holdout_df.select("raw", "label").union(prior_df))
        return cls(lexicon, gbt_model, calibration, base_rate)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each full text, without a shuffle.

        The score depends only on the text, so identical texts score the same. Null text is treated
        as empty, other columns are ignored, and each input row produces one output row.
        """
        return self._scored(documents, col("doc_id")).selectExpr(
            "kept AS doc_id", "score"
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Return the documents that score below ``threshold``, with all their columns.

        A model without trees cannot distinguish documents, so it drops none. If that is because
        every label is toxic, the labels are assumed to be invalid and ``ValueError`` is raised.
        """
        if self.trees is None:
            if self.base_rate == 1:
                raise ValueError(
                    "All labelled documents are toxic; label some clean ones too"
                )
            log.warning(
                "Too few toxic and clean labels to learn from; no document is dropped"
            )
            return documents
        scored_df = self._scored(documents, struct("*"))
        return scored_df.where(col("score") < threshold).select("kept.*")

    def _scored(self, documents: DataFrame, passthrough_col: Column) -> DataFrame:
        if self.trees is None:
            return documents.select(
                passthrough_col.alias("kept"), lit(self.base_rate).alias("score")
            )
        prepare_workers(documents.sparkSession)
        features = _feature_vector(text_or_empty(), lit(_ALL_FOLDS_VIEW), self.lexicon)
        features_df = documents.select(
            passthrough_col.alias("kept"), features.alias("features")
        )
        return self.calibration.transform(_with_raw_score(features_df, self.trees))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    sampled_labels_df = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .selectExpr("doc_id", "int(toxic) AS label")
        .orderBy(xxhash64("doc_id"), "doc_id", desc("label"))
        .limit(sample_rows)
    )
    deduplicated_df = (
        select_id_and_text(documents)
        .join(broadcast(sampled_labels_df.distinct()), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("text_hash", xxhash64("text"))
        .withColumn("fold", pmod("text_hash", lit(_NUM_FOLDS)).cast("int"))
    )
    return checkpoint_to_storage(deduplicated_df, "examples")


def _fit_lexicon(examples_df: DataFrame) -> Lexicon:
    schema = ", ".join(
        ["term string", *[f"{col_name} long" for col_name in _LABEL_FOLD_COLUMNS]]
    )
    term_counts_df = (
        map_partitions(
            examples_df.select("text", "fold", "label"), _count_terms, schema
        )
        .groupBy("term")
        .agg(*[F.sum(col_name).alias(col_name) for col_name in _LABEL_FOLD_COLUMNS])
    )
    weights = array(
        *[_toxic_share_lower_bound(view) for view in range(_ALL_FOLDS_VIEW + 1)]
    )
    term_weights_df = term_counts_df.select("term", weights.alias("weights"))
    supported_terms = term_weights_df.where(
        array_max("weights") >= min(TIER_THRESHOLDS.values())
    ).toArrow()
    weight_matrix = np.float32(flatten(supported_terms["weights"])[0]).reshape(
        -1, _ALL_FOLDS_VIEW + 1
    )
    return Lexicon(supported_terms["term"].to_pylist(), weight_matrix)


def _toxic_share_lower_bound(excluded_fold: int) -> Column:
    """Return the Wilson lower bound on the share of a term's occurrences that are in toxic documents."""
    folds = [fold for fold in range(_NUM_FOLDS) if fold != excluded_fold]
    toxic, clean = (
        total(col(f"{label}_{fold}") for fold in folds) / _EVIDENCE_SCALE
        for label in ("toxic", "clean")
    )
    occurrences = toxic + clean
    z_squared = _WILSON_Z_SCORE**2
    spread = sqrt(toxic * clean / greatest(occurrences, lit(1)) + z_squared / 4)
    return (toxic + z_squared / 2 - _WILSON_Z_SCORE * spread) / (
        occurrences + z_squared
    )


def _count_terms(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield weighted term counts by fold and class for each batch.

    Abusive text is repetitive, so every occurrence counts, but term frequency within a document is
    scaled sublinearly as ``1 + log2(tf)``.
    """
    for batch in slices:
        tokens = Tokens(batch["text"])
        label_fold_indices = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        for stem_length in STEM_LENGTHS:
            encoded = tokens.terms(stem_length).dictionary_encode()
            term_ids = (
                encoded.indices.fill_null(-1).to_numpy()[tokens.codes].astype(np.int64)
            )
            pair_keys, term_freqs = count_values(
                (term_ids * len(batch) + tokens.text_of)[term_ids >= 0]
            )
            term_ids, text_indices = np.divmod(pair_keys, len(batch))
            num_terms = len(encoded.dictionary)
            scaled_freqs = np.rint(_EVIDENCE_SCALE * (1 + np.log2(term_freqs)))
            counts = np.bincount(
                label_fold_indices[text_indices] * num_terms + term_ids,
                scaled_freqs,
                len(_LABEL_FOLD_COLUMNS) * num_terms,
            )
            yield {"term": encoded.dictionary} | dict(
                zip(
                    _LABEL_FOLD_COLUMNS,
                    counts.reshape(len(_LABEL_FOLD_COLUMNS), num_terms),
                )
            )


def _feature_vector(text_col: Column, view_col: Column, lexicon: Lexicon) -> Column:
    featurize_udf = arrow_udf(
        lambda *columns: _featurize_batch(*columns, lexicon), "array<double>"
    )
    return array_to_vector(featurize_udf(text_col, view_col))


def _featurize_batch(texts: pa.Array, views: pa.Array, lexicon: Lexicon) -> pa.Array:
    batch_matrices = [
        np.column_stack(
            list(dense_features(batch[0], batch[1].to_numpy(), lexicon).values())
        )
        for batch in slice_batches([pa.record_batch({"text": texts, "view": views})])
    ]
    matrix = np.concatenate(batch_matrices)
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _with_raw_score(df: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    return gbt_model.transform(df).withColumn("raw", vector_to_array("probability")[1])
