"""A model bundled with its preprocessing: the artifact that training saves and scoring loads."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.errors import MissingOutputError
from riskloom.functions.diagnosis import decision_columns
from riskloom.functions.numeric import count_missing
from riskloom.models.forest import RandomForest
from riskloom.models.forest_model import ForestModel
from riskloom.models.logistic import (
    LogisticModel,
    LogisticRegression,
    load_models_from_terms,
)
from riskloom.models.preprocessing import Preprocessor, Term
from riskloom.models.signature import Signature
from riskloom.schema import FEATURES, MODEL_FEATURES
from riskloom.sources import files
from riskloom.sources.formats import read_document
from riskloom.sources.versions import publishing, resolve_read_path, version_number

SERVED_VERSION = "1.0.0"
_MANIFEST_FILE = "package.json"
_MODEL_TYPES = {
    learner.name: learner.model_type for learner in (LogisticRegression, RandomForest)
}


@dataclass(frozen=True)
class ModelPackage:
    """Scores raw feature columns. ``details`` holds arbitrary JSON training metadata, e.g. parameters and metrics."""

    name: str
    preprocessor: Preprocessor
    model: LogisticModel | ForestModel
    details: Mapping[str, Any] = field(default_factory=dict)
    version: str = "unsaved"

    @property
    def signature(self) -> Signature:
        """The package's input and output schema."""
        return Signature.of(self.preprocessor.features)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, ``prediction`` and ``risk_level``, all null for rows with a missing feature.

        Raises ``UnusableDataError`` if ``df`` does not match the ``signature``.
        """
        self.signature.enforce(df)
        is_complete = count_missing(self.preprocessor.features) == 0
        scored_df = self.model.score(self.preprocessor.prepare(df))
        return scored_df.withColumn(
            "probability", when(is_complete, col("probability"))
        ).withColumns(decision_columns())

    def save(self, spark: SparkSession, path: str) -> str:
        """Save the package as the next numbered version under ``path`` and return the version directory."""
        with publishing(spark, path) as version_dir:
            self.model.save(spark, version_dir)
            manifest = {
                "name": self.name,
                "version": str(version_number(version_dir)),
                "features": self.preprocessor.features,
                "signature": asdict(self.signature),
                "terms": [asdict(term) for term in self.model.terms],
                "preprocessor": self.preprocessor.to_dict(),
                "details": self.details,
            }
            files.write_text(
                spark, f"{version_dir}/{_MANIFEST_FILE}", json.dumps(manifest, indent=2)
            )
        return version_dir

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest package under ``path``, or a specific version if ``path`` is a version directory.

        Raises ``MissingOutputError`` if no package exists.
        """
        version_dir = resolve_read_path(spark, path, "model")
        manifest = json.loads(
            read_document(spark, version_dir, _MANIFEST_FILE, "model")
        )
        preprocessor = Preprocessor.from_dict(manifest["preprocessor"])
        terms = (
            [Term(**term) for term in manifest["terms"]]
            if "terms" in manifest
            else preprocessor.terms
        )
        model = _MODEL_TYPES[manifest["name"]].load(spark, version_dir, terms)
        return cls(
            manifest["name"],
            preprocessor,
            model,
            manifest["details"],
            manifest["version"],
        )

    @classmethod
    def from_terms(cls, model_terms: DataFrame, version: str = SERVED_VERSION) -> Self:
        """Build a package from one logistic model version in ``model_terms``. The terms apply their own scaling."""
        models = load_models_from_terms(
            model_terms.where(col("model_version") == version)
        )
        if not models:
            raise MissingOutputError(f"No model of version {version} is stored.")
        return cls(
            LogisticRegression.name,
            Preprocessor.passthrough(MODEL_FEATURES),
            models[version],
            version=version,
        )

    @classmethod
    def from_nodes(cls, forest_nodes: DataFrame) -> Self:
        """Build a package from a ``forest_nodes`` table whose trees split on unscaled features."""
        preprocessor = Preprocessor.passthrough(FEATURES)
        return cls(
            RandomForest.name,
            preprocessor,
            ForestModel(preprocessor.terms, forest_nodes),
        )


def load_signature(spark: SparkSession, path: str) -> Signature:
    """Read the signature of the package at ``path`` without loading its model."""
    return Signature(
        **json.loads(read_document(spark, path, _MANIFEST_FILE, "model"))["signature"]
    )
