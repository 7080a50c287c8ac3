"""Publish a model with its predictions and evaluation metrics, and load it for later scoring."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame

from caretrail.models.learning import Predictor, TrainingResult
from caretrail.store import Store

logger = logging.getLogger(__name__)


def publish_model(
    store: Store, name: str, training_result: TrainingResult
) -> DataFrame:
    """Publish the model, `<name>_scores` and the single-row `<name>_quality`, and return the stored scores."""
    score_files = store.write(f"{name}_scores", training_result.scores)
    quality_files = store.write(
        f"{name}_quality", training_result.assess(store.read(score_files))
    )
    metadata = {}
    if training_result.predictor:
        metadata[name] = f"_models/{name}-{uuid.uuid4().hex[:12]}"
        training_result.predictor.save((store.root / metadata[name]).path)
    store.publish(
        {f"{name}_scores": score_files, f"{name}_quality": quality_files}, **metadata
    )
    logger.info("%s: %s", name, store.read(quality_files).first().asDict())
    return store.read(score_files)


def load_model(store: Store, name: str) -> Predictor:
    """Load the latest model published under `name`."""
    return Predictor.load((store.root / store.notes[name]).path)
