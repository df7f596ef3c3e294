"""Bag-of-words classification with Spark ML."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, count_if, get, lit

from payatlas.workspace import checkpoint_with_metrics

# Tokens are hashed to this many features, so the model's size does not depend on the data.
NUM_FEATURES = 2**14


@dataclass(frozen=True)
class TokenClassifier:
    """A fitted model and its class labels. ``model`` is ``None`` with fewer than two labels."""

    labels: list[str]
    model: Transformer | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        labels: Sequence[str],
        estimator: ProbabilisticClassifier,
    ) -> "TokenClassifier":
        """Fit on the columns ``tokens``, ``label`` (one of ``labels``) and ``weight``."""
        train_df, label_counts = checkpoint_with_metrics(
            _hash_features(train_df).select("features", "label", "weight"),
            **{
                f"n{i}": count_if(col("label") == label)
                for i, label in enumerate(labels)
            },
        )
        seen_labels = [label for i, label in enumerate(labels) if label_counts[f"n{i}"]]
        if len(seen_labels) < 2:
            return cls(seen_labels, None)
        label_index = array_position(lit(seen_labels), col("label")) - 1
        return cls(
            seen_labels,
            estimator.setWeightCol("weight").fit(
                train_df.withColumn("label", label_index)
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with the ``predicted`` label and its probability, ``confidence``."""
        if self.model is None:
            constant_label = lit(self.labels[0] if self.labels else None).cast("string")
            output_cols = {
                "predicted": constant_label,
                "confidence": lit(float(len(self.labels))),
            }
            return df.withColumns(output_cols).drop("tokens")
        output_cols = {
            "predicted": get(lit(self.labels), col("prediction").cast("int")),
            # Round for reproducibility: the trailing digits depend on task completion order.
            "confidence": F.round(array_max(vector_to_array(col("probability"))), 3),
        }
        scored = self.model.transform(_hash_features(df)).withColumns(output_cols)
        return scored.select(*df.drop("tokens").columns, *output_cols)


def _hash_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df)
