"""Publish model evaluation metrics alongside baseline metrics."""

import logging

from pyspark.sql import DataFrame

from weirlake.storage.versioned import publish

log = logging.getLogger(__name__)


def publish_evaluation(metrics: DataFrame, folder: str) -> None:
    """Publish one row of metrics as the ``evaluation`` table in a model's folder, and log it."""
    log.info("%s: %s", folder, publish(metrics, folder, "evaluation").first().asDict())
