"""Publish and load classifiers in a versioned model directory.

Each publish creates a new version atomically, so an interrupted save leaves the previous model in
service. A version contains::

    model/          the tree ensemble
    labels.json     class labels in label-code order
    features.json   feature names in input order
    scaler.json     each feature's median, mean and standard deviation
    metadata.json   training metadata; not required for scoring

The version's ``note`` stores checksums of the first four artifacts, so a modified model is rejected on load.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from flowlens.errors import ArtifactError
from flowlens.models.classifier import Classifier, Encoding
from flowlens.operators.scaling import Scaler
from flowlens.sources.storage import StoragePath
from flowlens.sources.versions import VersionedFolder

_LOADERS = {}
_REQUIRED_ARTIFACTS = ("model", "labels.json", "features.json", "scaler.json")

_log = logging.getLogger(__name__)


def publish(spark: SparkSession, classifier: Classifier, model_dir: str) -> None:
    """Save a fitted classifier as the latest version in ``model_dir``."""
    manifest = {"ensemble": classifier.ensemble.name}
    with VersionedFolder(spark, model_dir).new_version(manifest) as version_dir:
        classifier.ensemble.save(spark, version_dir / "model")
        save_encoding(classifier.encoding, version_dir)
        (version_dir / "metadata.json").write_json(classifier.metadata)
        manifest["digests"] = {
            name: (version_dir / name).digest() for name in _REQUIRED_ARTIFACTS
        }


def has_published(spark: SparkSession, model_dir: str) -> bool:
    return VersionedFolder(spark, model_dir).newest() is not None


def load_published(spark: SparkSession, model_dir: str) -> Classifier:
    """Load the latest model. Raise ``ArtifactError`` if a required artifact is missing, empty or corrupt."""
    with _wrap_artifact_errors("model", model_dir):
        version = VersionedFolder(spark, model_dir).newest()
        if version is None:
            raise ArtifactError(f"No model has been published in {model_dir}.")
        encoding = load_encoding(version.path)
        if modified := [
            name
            for name in _REQUIRED_ARTIFACTS
            if (version.path / name).digest() != version.note["digests"][name]
        ]:
            raise ArtifactError(
                f"The model in {model_dir} is absent, empty or corrupt: {modified} changed."
            )
        ensemble = _LOADERS[version.note["ensemble"]](spark, version.path / "model")
        if (len(encoding.features), len(encoding.labels)) != ensemble.shape:
            raise ArtifactError(
                f"The features and labels in {model_dir} are not those of its trees."
            )
    try:
        with _wrap_artifact_errors("training metadata", version.path):
            metadata = dict((version.path / "metadata.json").read_json())
    except ArtifactError as error:
        _log.warning("%s Scoring goes on without it.", error)
        metadata = {}
    return Classifier(ensemble, encoding, metadata)


def save_encoding(encoding: Encoding, folder: StoragePath) -> None:
    (folder / "labels.json").write_json(encoding.labels)
    (folder / "features.json").write_json(encoding.features)
    (folder / "scaler.json").write_json(encoding.scaler.to_document())


def load_encoding(folder: StoragePath) -> Encoding:
    with _wrap_artifact_errors("label mapping", folder):
        labels = _read_names(folder / "labels.json")
    with _wrap_artifact_errors("feature list", folder):
        features = _read_names(folder / "features.json")
    with _wrap_artifact_errors("scaler", folder):
        return Encoding(
            labels,
            Scaler.from_document((folder / "scaler.json").read_json()).restricted_to(
                features
            ),
        )


def _read_names(path: StoragePath) -> tuple[str, ...]:
    names = path.read_json()
    if not (
        names
        and isinstance(names, list)
        and all(isinstance(name, str) for name in names)
    ):
        raise ValueError("Expected a list of names.")
    return tuple(names)


@contextmanager
def _wrap_artifact_errors(what: str, folder: StoragePath | str) -> Iterator[None]:
    try:
        yield
    except (
        Py4JJavaError,
        PySparkException,
        ValueError,
        LookupError,
        TypeError,
        AttributeError,
    ) as error:
        raise ArtifactError(
            f"The {what} in {folder} is absent, empty or corrupt."
        ) from error
