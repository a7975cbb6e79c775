"""Profile job: write each crop's seasonal profile and the legend shared by all charts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from fieldtrace.functions.display import CLASS_COLORS
from fieldtrace.jobs.signatures import read_signatures
from fieldtrace.operators.classes import class_profile
from fieldtrace.operators.signatures import filter_labelled
from fieldtrace.sources.store import Workspace

log = logging.getLogger(__name__)

PROFILE, LEGEND = "class_profile", "class_legend"


class TooManyClassesError(ValueError):
    """Raised when there are more classes than distinguishable colours."""


def write_profile(workspace: Workspace, crop_codes: DataFrame) -> DataFrame:
    """Write and return each class's mean curve and spread, computed from the stored signatures."""
    signatures, dates = read_signatures(workspace)
    return workspace.table(PROFILE).publish(
        class_profile(filter_labelled(signatures), crop_codes, dates)
    )


def write_legend(workspace: Workspace, legend: DataFrame, strict: bool = True) -> None:
    """Write the legend if every class has a colour; otherwise raise if `strict`, or warn."""
    n_classes = legend.count()
    if n_classes <= len(CLASS_COLORS):
        workspace.table(LEGEND).publish(legend)
        return
    message = f"no legend is written: {n_classes} classes, but only {len(CLASS_COLORS)} colours"
    if strict:
        raise TooManyClassesError(message)
    log.warning(message)
