"""Configuration shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOD_TOKEN_ID = 1


@dataclass(frozen=True)
class ClassifierTarget:
    """A classifier's target column in ``labels``, its test fold and its decision threshold."""

    column: str
    folds: int
    test_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether a row is in the test fold, based on the CRC32 of its ``doc_id``."""
        fold = crc32(col("doc_id").cast("string").cast("binary")) % self.folds
        return fold.eqNullSafe(self.test_fold)

    def training_labels(self, labels: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``label`` of the rows outside the test fold."""
        return labels.filter(~self.is_held_out()).select(
            "doc_id", col(self.column).alias("label")
        )


QUALITY_TARGET = ClassifierTarget("quality", folds=5, test_fold=0, threshold=0.3)
TOXICITY_TARGET = ClassifierTarget("toxic", folds=3, test_fold=1, threshold=0.7)
